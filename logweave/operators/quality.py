"""Recording quality: which uploads the loaders would reject, and a model that predicts it
from a recording's profile before any conversion runs."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions import payload as P
from logweave.operators.flight import METADATA_TYPES, finite_time
from logweave.operators.messages import decoded_rows
from logweave.session import checkpoint_root
from logweave.sources.tables import distinct_rows

FEATURES = [
    "log_size", "has_summary_flag", "is_mcap", "is_bin", "is_parquet",
    "rows", "copy_share", "invalid_share", "untimed_share",
]


def failure_labels(log_files: DataFrame, log_messages: DataFrame, flight_records: DataFrame) -> DataFrame:
    """``source, fails``: whether converting or loading the recording would stop.

    A message log fails when a payload holds valid JSON that is not an object, an array
    element that is itself an object or array, or a data byte outside 0..255; a flight log
    fails when a record that becomes a point has a NaN or infinite time.
    """
    # Copies of a message cannot change a maximum, so nothing here is de-duplicated.
    non_object = log_messages.select(
        "source",
        F.expr("try_parse_json(try_validate_utf8(CAST(payload AS STRING))) IS NOT NULL").alias("_json"),
        F.expr("try_cast(try_parse_json(try_validate_utf8(CAST(payload AS STRING))) AS MAP<STRING, VARIANT>) IS NULL")
        .alias("_not_obj"),
    ).groupBy("source").agg(F.max(F.col("_json") & F.col("_not_obj")).alias("non_object"))
    dec = decoded_rows(log_messages, keep=("source",)).where("valid")
    cells = dec.select("source", F.explode(F.filter("leaves", lambda x: x["kind"] != "array")).alias("x"))
    bad_cells = cells.groupBy("source").agg(
        F.max(
            (F.col("x.kind") == "nested")
            | (F.col("x.path").contains("data[") & (F.col("x.kind") == "int") & ~F.col("x.value_long").between(0, 255))
        ).alias("bad_cell")
    )
    r = flight_records.select("source", "measurement", "timestamp_s")
    bad_time = r.where(~F.col("measurement").isin(*METADATA_TYPES)).groupBy("source").agg(
        F.max(F.col("timestamp_s").isNotNull() & ~finite_time()).alias("bad_time")
    )
    files = log_files.select("source").distinct()
    out = files.join(non_object, "source", "left").join(bad_cells, "source", "left").join(bad_time, "source", "left")
    fails = F.coalesce(F.col("non_object"), F.lit(False)) | F.coalesce(F.col("bad_cell"), F.lit(False)) | F.coalesce(
        F.col("bad_time"), F.lit(False)
    )
    return out.select("source", fails.alias("fails"))


def recording_profiles(log_files: DataFrame, log_messages: DataFrame, flight_records: DataFrame) -> DataFrame:
    """Cheap per-recording features: catalogue fields and row-level counts that need no
    payload decoding beyond a validity check."""
    cat = distinct_rows(log_files, ["source"]).select(
        "source", "format",
        F.log10(F.greatest(F.col("size_bytes"), F.lit(1))).alias("log_size"),
        F.when(F.col("has_summary"), 1.0).when(~F.col("has_summary"), 0.0).otherwise(-1.0).alias("has_summary_flag"),
        (F.col("format") == "mcap").cast("double").alias("is_mcap"),
        (F.col("format") == "bin").cast("double").alias("is_bin"),
        (F.col("format") == "parquet").cast("double").alias("is_parquet"),
    )
    flagged = distinct_rows(P.payload_validity_flag(log_messages.select("source", "seq", "payload")))
    msg = flagged.groupBy("source").agg(F.count(F.lit(1)).alias("m_rows"), F.count_if(~F.col("valid")).alias("m_bad"))
    copies = log_messages.groupBy("source").agg(F.count(F.lit(1)).alias("m_all")).unionByName(
        flight_records.groupBy("source").agg(F.count(F.lit(1)).alias("m_all"))
    )
    recs = distinct_rows(flight_records.select("source", "seq", "timestamp_s")).groupBy("source").agg(
        F.count(F.lit(1)).alias("r_rows"), F.count_if(F.col("timestamp_s").isNull()).alias("r_untimed")
    )
    prof = cat.join(msg, "source", "left").join(recs, "source", "left").join(
        copies.groupBy("source").agg(F.sum("m_all").alias("all_rows")), "source", "left"
    )
    rows = F.coalesce(F.col("m_rows"), F.lit(0)) + F.coalesce(F.col("r_rows"), F.lit(0))
    return prof.select(
        "source", "format", "log_size", "has_summary_flag", "is_mcap", "is_bin", "is_parquet",
        rows.cast("double").alias("rows"),
        F.when(rows > 0, F.coalesce(F.col("all_rows"), F.lit(0)) / rows - 1).otherwise(0.0).alias("copy_share"),
        F.when(F.col("m_rows") > 0, F.col("m_bad") / F.col("m_rows")).otherwise(0.0).alias("invalid_share"),
        F.when(F.col("r_rows") > 0, F.col("r_untimed") / F.col("r_rows")).otherwise(0.0).alias("untimed_share"),
    )


def fail_probability(model: LogisticRegressionModel) -> Column:
    """The model's probability of failing, as plain arithmetic over the columns of features."""
    terms = [F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)]
    return 1 / (1 + F.exp(-(reduce(lambda a, b: a + b, terms) + model.intercept)))


def bad_recording_classifier(
    log_files: DataFrame, log_messages: DataFrame, flight_records: DataFrame, training: DataFrame | None = None
) -> DataFrame:
    """Per recording: its profile-based probability of failing, the prediction, and the
    actual outcome where it is known.

    A logistic regression (Spark ML, trained with distributed gradient aggregation) is fit
    on the recordings whose outcome is computed from their data (``training``, by
    default all of them), then applied to every profile.
    """
    profiles = recording_profiles(log_files, log_messages, flight_records)
    labels = failure_labels(log_files, log_messages, flight_records)
    # One row per recording; materialised once so the optimiser's passes over it do not
    # recompute the profiles from the raw tables.
    checkpoint_root(log_files.sparkSession)
    labelled = profiles.join(labels, "source").withColumn("label", F.col("fails").cast("double")).checkpoint(eager=True)
    train = labelled if training is None else labelled.join(training.select("source"), "source", "left_semi")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(assembler.transform(train))
    # The scores need no functions over vectors, which Spark cannot always send to its tasks.
    scored = labelled.withColumn("fail_probability", fail_probability(model))
    return scored.select("source", "format", "fail_probability", (F.col("fail_probability") > 0.5).alias("predicted_fail"), "fails")
