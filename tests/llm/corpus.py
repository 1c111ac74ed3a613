"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random

from pyspark.sql import functions as F

from shiftproof.sources.folder import read_table
from tests.support import initial_plan, collect_rows, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "two words",
    "\x00\x1c\x1f\x7f",
    "1234 5678 !!",
    "ÉCOLE École İstanbul \u212aelvin STRAßE",
    "no\u00a0break \u2003 wide\u3000 \u0085\nspace\u2028 line",
    "\ufeff😀 👩‍👩‍👧 日本語のテキスト、句読点。",
    "it's they're 'll   trailing   \n\n\n next\r\n",
    "a\n\n <|endoftext|>  b<|endoftext|><|endoftext|> <|endof text|>",
]


def generate_prose(seed, n_words=80):
    """Generate seeded random text that mixes synthetic words with English stop words."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "to", "with"])
        return "".join(
            rng.choices("ba ke li mo nu pra sti tor".split(), k=rng.randint(2, 4))
        )

    return " ".join(generate_word() for _ in range(n_words)) + "."


def documents(spark, texts):
    """Create a DataFrame of the texts with sequential document IDs starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def load_sample_texts(spark, sample_tables):
    """Return the sample document texts followed by the edge-case texts."""
    texts_df = read_table(spark, sample_tables, "documents").select("text")
    return [*(text for (text,) in collect_rows(texts_df)), *EDGE_CASE_TEXTS]


def write_temp_tables(tmp_path, **tables):
    """Write each DataFrame as a Parquet table under `tmp_path` and return that directory."""
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def with_conflicting_columns(df, names):
    """Add columns whose names collide with those an operator creates."""
    return df.withColumns({name: F.lit("theirs") for name in [*names.split(), "a.b c"]})


def assert_native_plan(df, shuffles=None):
    """Assert that the plan has no Python or Cartesian nodes; check the shuffle count if given."""
    plan = initial_plan(df)
    assert not any(
        node in plan for node in ("Python", "InArrow", "InPandas", "Cartesian")
    )
    assert shuffles is None or plan.count("Exchange hashpartitioning") == shuffles
