"""Builders for small column catalogs and mapping tables, all in schema 's'."""

from tests.support import table

CATALOG_SCHEMA = """
    entry_id long, schema_name string, db_side string, table_name string, column_name string,
    ordinal_position int, data_type string, data_length int, data_precision int, data_scale int,
    is_nullable string, table_rows long, index_names array<string>,
    key_refs array<struct<constraint_name: string, constraint_type: string, key_position: int,
        referenced_table: string, referenced_column: string>>
"""
MAPPINGS_SCHEMA = """
    mapping_id long, schema_name string, source_table string, source_column string,
    source_type string, target_table string, target_column string, target_type string,
    is_nullable string, risk string, review_status string, approved boolean
"""


def column(path, data_type="INT", primary=None, foreign=None, **more):
    """Build a catalog entry for 'table.column'.

    `foreign` is a foreign key given as (constraint name, referenced 'table.column').
    """
    keys = [{"constraint_name": primary, "constraint_type": "P"}] if primary else []
    if foreign:
        parent = dict(
            zip(["referenced_table", "referenced_column"], foreign[1].split("."))
        )
        keys.append({"constraint_name": foreign[0], "constraint_type": "R", **parent})
    names = dict(zip(["table_name", "column_name"], path.split(".")))
    defaults = {
        "db_side": "source",
        "is_nullable": "Y",
        "key_refs": keys,
        "index_names": [],
    }
    return {**names, "data_type": data_type, **defaults, **more}


def mapping(path, target_type="INT", source_type="INT", **more):
    table_name, column_name = path.split(".")
    source = {
        "source_table": table_name,
        "source_column": column_name,
        "source_type": source_type,
    }
    target = {
        "target_table": table_name,
        "target_column": column_name,
        "target_type": target_type,
    }
    defaults = {
        "is_nullable": "Y",
        "risk": "Low",
        "review_status": "Compatible",
        "approved": True,
    }
    return {**source, **target, **defaults, **more}


def catalog(spark, *entries):
    rows = [
        {"entry_id": i, "ordinal_position": i, "schema_name": "s", **entry}
        for i, entry in enumerate(entries)
    ]
    return table(spark, CATALOG_SCHEMA, rows)


def mappings(spark, *entries):
    rows = [
        {"mapping_id": i, "schema_name": "s", **entry}
        for i, entry in enumerate(entries)
    ]
    return table(spark, MAPPINGS_SCHEMA, rows)
