"""Helpers for calling a user-configured language model from a Spark job."""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pkgutil import resolve_name

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MODEL_SETTING = "spark.shiftproof.languageModel"

# Takes a prompt and returns the model's response. Runs on the executors.
LanguageModel = Callable[[str], str]


def load_configured_model(spark: SparkSession) -> LanguageModel | None:
    """Resolve the 'module:function' path in `MODEL_SETTING`, or return None if it is unset."""
    import_path = spark.conf.get(MODEL_SETTING, None)
    return resolve_name(import_path) if import_path else None


def query_model(prompt: Column, model: LanguageModel, max_workers: int = 8) -> Column:
    """Return the model's response. Null prompts and errors yield null without failing the job."""

    def try_call_model(text: str | None) -> str | None:
        try:
            return text and model(text)
        except Exception as error:
            logging.getLogger("shiftproof.language_model").warning(
                "The model failed: %r", error
            )
            return None

    @F.pandas_udf("string")
    def query_batch(prompts: pd.Series) -> pd.Series:
        with ThreadPoolExecutor(max_workers) as pool:
            return pd.Series(list(pool.map(try_call_model, prompts)), dtype=object)

    # Mark the UDF as nondeterministic so the optimizer never evaluates it twice.
    return query_batch.asNondeterministic()(prompt)
