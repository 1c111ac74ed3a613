"""Migration planning for stored procedures and views."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftproof.functions.code_text import (
    HIGH_SIGNALS,
    MEDIUM_SIGNALS,
    normalised_code,
    find_signals,
)
from shiftproof.functions.logic import (
    FAIL,
    PASS,
    first_matching_label,
    holds,
    lookup_value,
)
from shiftproof.operators.catalog import filter_source_entries, filter_target_entries
from shiftproof.operators.keyed import last_per_key, lookup

_OBJECT_KEY = ["schema_name", "upper_name"]


def assess_conversion_risks(objects: DataFrame) -> DataFrame:
    """Rate each source object's conversion risk by the dialect constructs anywhere in its text."""
    return _with_risk_signals(objects).select(
        "object_id",
        "risk",
        F.array_size("high").alias("high_hits"),
        F.array_size("medium").alias("medium_hits"),
        F.concat_ws(",", "high", "medium").alias("signals"),
    )


def build_review_advice(objects: DataFrame) -> DataFrame:
    """Return rewrite guidance and approval status per source object and construct (or 'NONE').

    An existing decision is preserved as 'kept'. Otherwise low-risk objects are approved as 'auto'
    and all others are 'pending'.
    """
    risk = F.col("risk")
    approved = F.col("approved")
    signal = F.col("signal_name")
    is_low_risk = risk == "Low"
    signals = F.when(is_low_risk, F.lit(["NONE"])).otherwise(F.concat("high", "medium"))
    guidance_by_signal = {
        name.strip(): text for name, text in (HIGH_SIGNALS | MEDIUM_SIGNALS).items()
    }
    decision = first_matching_label(
        {"kept": approved.isNotNull(), "auto": is_low_risk}, "pending"
    )
    object_signals = _with_risk_signals(objects).select(
        "object_id",
        F.explode(signals).alias("signal_name"),
        risk,
        lookup_value(risk, {"High": "reject", "Medium": "approve"}).alias(
            "recommendation"
        ),
        F.coalesce(approved, is_low_risk).alias("approved"),
        decision.alias("decision"),
    )
    return object_signals.withColumn(
        "guidance", lookup_value(signal, guidance_by_signal)
    )


def count_constructs_by_schema(objects: DataFrame) -> DataFrame:
    """Return the number and fraction of source objects that use each construct, per schema.

    All constructs are counted in a single aggregation, and only then unpivoted into rows.
    """
    code = F.col("upper_code")
    signal_counts = [
        F.struct(
            F.lit(signal.strip()).alias("signal_name"),
            F.lit(severity).alias("severity"),
            F.count_if(code.contains(signal)).alias("object_count"),
        )
        for severity, signals in (("High", HIGH_SIGNALS), ("Medium", MEDIUM_SIGNALS))
        for signal in signals
    ]
    return (
        _with_uppercase_code(objects)
        .groupBy("schema_name")
        .agg(F.count("*").alias("objects"), F.array(*signal_counts).alias("tallies"))
        .select("schema_name", F.inline("tallies"), "objects")
        .filter(F.col("object_count") > 0)
        .withColumn("object_share", F.col("object_count") / F.col("objects"))
        .drop("objects")
    )


def build_change_plan(objects: DataFrame) -> DataFrame:
    """Label each source object 'create', 'alter', or 'no_change' if its draft is already deployed.

    Definitions are normalised and hashed as they are read, so no code text is shuffled.
    """
    deployed = filter_target_entries(objects).select(
        *_name(),
        "last_ddl_time",
        F.col("object_id").alias("target_object_id"),
        _hash_normalised_code(F.coalesce("code_text", F.lit(""))).alias("deployed"),
    )
    latest_deployed = last_per_key(
        deployed, _OBJECT_KEY, ["last_ddl_time", "target_object_id"]
    )
    draft = F.col("draft_text")
    drafts = filter_source_entries(objects).select(
        *_name(),
        "object_id",
        F.when(draft != "", _hash_normalised_code(draft)).alias("drafted"),
    )
    actions = {
        "create": F.col("target_object_id").isNull(),
        "no_change": F.col("drafted") == F.col("deployed"),
    }
    action = first_matching_label(actions, "alter").alias("ddl_action")
    return lookup(drafts, latest_deployed, _OBJECT_KEY).select(
        "object_id", "target_object_id", action
    )


def check_deployment_status(objects: DataFrame) -> DataFrame:
    """Check that approved objects exist in the target, failing any marked deployed but missing."""
    target_objects = (
        filter_target_entries(objects)
        .select(*_name())
        .distinct()
        .withColumn("found", F.lit(True))
    )
    source_objects = filter_source_entries(objects).withColumn(
        "upper_name", F.upper("object_name")
    )
    approved_objects = source_objects.filter("approved")
    statuses = {PASS: F.col("found"), FAIL: F.col("deploy_status") == "deployed"}
    return lookup(approved_objects, target_objects, _OBJECT_KEY).select(
        "object_id",
        "schema_name",
        "object_name",
        holds(F.col("found")).alias("in_target"),
        first_matching_label(statuses, "NOT_DEPLOYED").alias("status"),
    )


def _with_uppercase_code(objects: DataFrame) -> DataFrame:
    return filter_source_entries(objects).withColumn("upper_code", F.upper("code_text"))


def _with_risk_signals(objects: DataFrame) -> DataFrame:
    code = F.col("upper_code")
    signal_columns = {
        "high": find_signals(code, HIGH_SIGNALS),
        "medium": find_signals(code, MEDIUM_SIGNALS),
    }
    risk_conditions = {
        "High": F.array_size("high") > 0,
        "Medium": F.array_size("medium") > 0,
    }
    risk = first_matching_label(risk_conditions, "Low")
    return (
        _with_uppercase_code(objects)
        .withColumns(signal_columns)
        .withColumn("risk", risk)
    )


def _name() -> list[Column]:
    return [F.col("schema_name"), F.upper("object_name").alias("upper_name")]


def _hash_normalised_code(code: Column) -> Column:
    return F.unhex(F.sha2(normalised_code(code), 256))
