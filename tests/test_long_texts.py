"""Text values are processed in full, so no regex may take quadratic time in the input length.

The inputs are synthetic: each repeats an opening token that is never terminated.
"""

import time

import pytest
from pyspark.sql import functions as F

from shiftproof.functions.code_text import normalised_code
from shiftproof.functions.json_text import is_json_document
from shiftproof.operators.redaction import redact
from shiftproof.operators.translation import translate_objects
from tests.support import collect_rows, table

TOKEN_PREFIXES = ["/* ", " ", "(", "a@", "a.", "a||", "[1,", "x", "1"]
# A quadratic-time regex takes minutes on input of this length.
TEXT_LENGTH = 300_000


def translate(texts):
    header = "PROCEDURE p (a OUT NUMBER) IS BEGIN SELECT 1 INTO a FROM DUAL; a := "
    metadata = {"schema_name": "s", "object_name": "p", "object_type": "PROCEDURE"}
    constants = {**metadata, "object_id": 1, "db_side": "source", "approved": True}
    objects_df = texts.withColumns(
        {name: F.lit(value) for name, value in constants.items()}
    )
    return translate_objects(
        objects_df.withColumn("code_text", F.concat(F.lit(header), "text"))
    )


def normalise(texts):
    return texts.select(normalised_code(F.col("text")))


def validate_json(texts):
    return texts.select(is_json_document(F.concat(F.lit("["), "text")))


def hide_personal_data(texts):
    return redact(texts, text_columns=["text"])


@pytest.mark.parametrize(
    "process", [translate, normalise, validate_json, hide_personal_data]
)
def test_processes_long_texts_within_time_limit(spark, process):
    texts = table(
        spark,
        "text string",
        [(prefix * (TEXT_LENGTH // len(prefix)),) for prefix in TOKEN_PREFIXES],
    )
    start_time = time.perf_counter()
    assert len(collect_rows(process(texts))) == len(TOKEN_PREFIXES)
    assert time.perf_counter() - start_time < 60
