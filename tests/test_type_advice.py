import json
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from shiftproof.functions.language_model import MODEL_SETTING
from shiftproof.jobs.schemas.queries import (
    generate_mappings,
    model_type_advice,
    type_mapping,
)
from shiftproof.operators.type_advice import recommend_types, make_model_adviser
from tests.support import assert_rows_equal, collect_rows, table


@pytest.fixture
def catalog(spark):
    schema = "db_side string, data_type string, data_length int, data_precision int, data_scale int"
    types = ["clob", "CLOB", "CLOB ", "DATE", "MONEY", "BLOB"]
    return table(spark, schema, [("source", name, None, None, None) for name in types])


def test_custom_adviser_overrides_mapping_rules(spark, awkward_tables):
    def map_all_to_text(signatures_df):
        return signatures_df.withColumn("target_type", F.lit("TEXT"))

    expected_df = type_mapping(spark, awkward_tables).withColumn(
        "target_type", F.lit("TEXT")
    )
    assert_rows_equal(
        type_mapping(spark, awkward_tables, map_all_to_text), collect_rows(expected_df)
    )


def test_calls_model_once_per_signature_and_falls_back_to_rules_on_failure(
    catalog, tmp_path
):
    def stub_model(prompt):
        # Stub language model with hard-coded responses.
        (tmp_path / uuid4().hex).write_text(prompt)
        if "CLOB" in prompt:
            response = {"target_type": "varchar(max)", "risk": "high", "confidence": 80}
            return f"```json\n{json.dumps(response)}\n```"
        if "DATE" in prompt:
            raise TimeoutError
        if "MONEY" in prompt:
            return json.dumps({"target_type": "INT; DROP TABLE x", "risk": "Low"})
        return "I cannot say."

    advice_df = recommend_types(catalog, make_model_adviser(stub_model))

    expected = [("VARCHAR(MAX)", "High", 0.8, "model")] * 3
    fallback_types = ["DATETIME2", "DECIMAL(19,4)", "VARBINARY(MAX)"]
    expected += [(name, "Medium", 0.7, "rules") for name in fallback_types]
    for _ in range(2):
        assert_rows_equal(
            advice_df.select("target_type", "risk", "confidence", "advised_by"),
            expected,
        )
    assert len(list(tmp_path.iterdir())) == 4


@pytest.mark.parametrize("settings", [{}, {MODEL_SETTING: "textwrap:dedent"}])
def test_falls_back_to_rules_without_usable_model(
    spark, configure, awkward_tables, settings
):
    configure(settings)
    ratings_df = generate_mappings(spark, awkward_tables)
    rule_based_df = type_mapping(spark, awkward_tables).join(ratings_df, "entry_id")
    columns = ["entry_id", "target_type", "risk"]

    advice_df = model_type_advice(spark, awkward_tables).select(*columns, "advised_by")
    assert_rows_equal(
        advice_df, collect_rows(rule_based_df.select(*columns, F.lit("rules")))
    )
