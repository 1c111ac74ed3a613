"""Jobs that assess, translate and track the deployment of stored procedures and views."""

from pyspark.sql import DataFrame, SparkSession

from shiftproof.functions.language_model import load_configured_model
from shiftproof.operators import code_objects
from shiftproof.operators.translation import translate_objects
from shiftproof.sources.folder import read_table


def code_risk_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess the conversion risk of each procedure or view from the SQL constructs it uses."""
    return code_objects.assess_conversion_risks(_read_code_objects(spark, data_dir))


def code_signal_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the objects using each dialect-specific construct per schema, for effort planning."""
    return code_objects.count_constructs_by_schema(_read_code_objects(spark, data_dir))


def code_review_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a rewrite for each construct and auto-approve low-risk objects pending review."""
    return code_objects.build_review_advice(_read_code_objects(spark, data_dir))


def code_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate all procedures and views into target-dialect drafts, preserving approvals."""
    return translate_objects(
        _read_code_objects(spark, data_dir), load_configured_model(spark)
    )


def code_change_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose CREATE, ALTER or no action for each draft, ignoring cosmetic changes."""
    return code_objects.build_change_plan(_read_code_objects(spark, data_dir))


def code_deploy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that every approved procedure and view exists in the target."""
    return code_objects.check_deployment_status(_read_code_objects(spark, data_dir))


def _read_code_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "code_objects")
