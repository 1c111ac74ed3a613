import pytest

from shiftproof.functions.dialect import (
    mask_strings_and_comments,
    unmask_strings_and_comments,
)
from shiftproof.jobs.stored_code.queries import code_translation
from shiftproof.operators.translation import translate_objects
from tests.support import assert_rows_equal, evaluate, run_sql, table

OBJECTS_SCHEMA = """
    object_id int, schema_name string, db_side string, object_name string, object_type string,
    code_text string, approved boolean
"""
HEADER = "CREATE OR ALTER VIEW [v] AS\n"


def translate(spark, object_type, sources, model=None):
    rows = [
        (i, "s", "source", "v", object_type, code, True)
        for i, code in enumerate(sources)
    ]
    return sorted(
        translate_objects(table(spark, OBJECTS_SCHEMA, rows), model).collect()
    )


def test_translates_supported_expressions_to_tsql(spark):
    cases = {
        "SELECT nvl(a, NVL(b, 0)) FROM t": "SELECT COALESCE(a, COALESCE(b, 0)) FROM t",
        "SELECT SYSDATE - 7 FROM dual": "SELECT DATEADD(day, -7, GETDATE())",
        "SELECT s.ids.NEXTVAL FROM t": "SELECT NEXT VALUE FOR s.ids FROM t",
        "SELECT DECODE(a,'x',POWER(1, 2),0)": "SELECT CASE a WHEN 'x' THEN POWER(1, 2) ELSE 0 END",
        "SELECT to_date(a, 'yyyymmdd')": "SELECT CONVERT(DATETIME2, a, 112)",
        "SELECT CEIL(a) MINUS SELECT b": "SELECT CEILING(a) EXCEPT SELECT b",
        "SELECT SUBSTR(a, 2, 3)": "SELECT SUBSTRING(a, 2, 3)",
        "SELECT é || ' ' || t.b AS c": "SELECT CONCAT(é, ' ', t.b) AS c",
        "SELECT 'it''s NVL(a) -- ||' -- SYSDATE'": "SELECT 'it''s NVL(a) -- ||' -- SYSDATE'",
    }
    results = translate(spark, "VIEW", cases)
    assert [result.target_code for result in results] == [
        HEADER + code for code in cases.values()
    ]
    assert {result.status for result in results} == {"converted"}


def test_translates_procedure_header_parameters_and_variables(spark):
    source = """PROCEDURE count_of (p_key IN NUMBER, p_text OUT VARCHAR2) IS
  v_n NUMBER(9);
BEGIN
  SELECT COUNT(*) INTO v_n FROM t WHERE t.own_key = 2*p_key;
  p_text := 'v_n: ' || TO_CHAR(v_n);
END;"""
    expected = """\
CREATE OR ALTER PROCEDURE count_of (@p_key DECIMAL(38,10), @p_text NVARCHAR(MAX) OUTPUT) AS
SET NOCOUNT ON;
  DECLARE @v_n DECIMAL(38,10);
BEGIN
  SELECT @v_n = COUNT(*) FROM t WHERE t.own_key = 2*@p_key;
  SET @p_text = CONCAT('v_n: ', CAST(@v_n AS NVARCHAR(MAX)));
END;"""
    (result,) = translate(spark, "PROCEDURE", [source])
    assert (result.target_code, result.status) == (expected, "converted")


def test_flags_unsupported_constructs_for_review(spark):
    cases = {
        "SELECT DECODE(a, NULL, 1, 0) FROM t WHERE ROWNUM < 5;": "DECODE,ROWNUM",
        "SELECT a || b + 1 FROM t;": "||",
        "dbms_lock.sleep(1); EXCEPTION WHEN OTHERS THEN NULL;": "DBMS_LOCK,EXCEPTION",
        "total := 1;": "@TOTAL",
        "SELECT SUBSTR(a, -2), INSTR(a, 'x') FROM t;": "SUBSTR,INSTR",
        "SELECT TRUNC(a), ADD_MONTHS(a, 1), own.tax(a) FROM t;": "TRUNC,ADD_MONTHS,OWN.TAX",
        "SELECT 1 FROM t, u WHERE t.a = u.a(+) CONNECT BY PRIOR a = b;": "(+),CONNECT BY",
        "RAISE_APPLICATION_ERROR(-20001, 'no');": "RAISE_APPLICATION_ERROR",
        "refresh_all; NULL;": "REFRESH_ALL,NULL",
    }
    results = translate(
        spark, "PROCEDURE", [f"PROCEDURE p IS BEGIN {body} END;" for body in cases]
    )
    assert [result.open_constructs for result in results] == list(cases.values())
    assert {result.status for result in results} == {"needs_review"}


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("salary", "UPDATE emp SET salary = salary * 2;"),
        ("salary", "DELETE FROM emp WHERE salary > 9;"),
        ("p_pay", "UPDATE emp SET a = 1, p_pay = 2;"),
        ("p_pay", "INSERT INTO emp (a, p_pay) VALUES (1, p_pay);"),
        ("p_key", "DELETE FROM t WHERE t.p_key = 2*p_key;"),
    ],
)
def test_flags_variable_and_column_name_collision_for_review(spark, name, statement):
    source = f"PROCEDURE p ({name} NUMBER) IS BEGIN {statement} END p;"
    (result,) = translate(spark, "PROCEDURE", [source])
    assert result.target_code.endswith(f"BEGIN {statement} END;")
    assert (result.open_constructs, result.status) == (
        f"NAME CLASH {name.upper()}",
        "needs_review",
    )


def test_reports_unsupported_declarations(spark):
    source = "PROCEDURE p (p_a IN INTEGER) IS v_b CONSTANT INTEGER; BEGIN COMMIT; END;"
    (row,) = translate(spark, "PROCEDURE", [source])
    assert (
        row.open_constructs == "V_B,P_A"
        and "IF @@TRANCOUNT > 0 COMMIT;" in row.target_code
    )


def test_translates_output_ref_cursor_to_result_set(spark):
    source = """PROCEDURE lines_of (p_head IN NUMBER, p_lines OUT SYS_REFCURSOR) AS
BEGIN
  OPEN p_lines FOR SELECT l.a FROM line l WHERE l.head = p_head;
EXCEPTION WHEN OTHERS THEN
  DBMS_OUTPUT.PUT_LINE('failed: ' || SQLERRM);
  RAISE;
END lines_of;"""
    expected = """CREATE OR ALTER PROCEDURE lines_of (@p_head DECIMAL(38,10)) AS
SET NOCOUNT ON;
BEGIN
  SELECT l.a FROM line l WHERE l.head = @p_head;
EXCEPTION WHEN OTHERS THEN
  PRINT (CONCAT('failed: ', ERROR_MESSAGE()));
  THROW;
END;"""
    (result,) = translate(spark, "PROCEDURE", [source])
    assert (result.target_code, result.open_constructs) == (expected, "EXCEPTION")


def test_uses_model_only_when_rule_translation_is_incomplete(spark):
    def stub_model(prompt):
        # Stub language model with hard-coded responses.
        return (
            "No."
            if "DECODE" in prompt
            else "```sql\nCREATE OR ALTER VIEW v AS SELECT 2\n```"
        )

    sources = ["SELECT 1", "SELECT ROWNUM", "SELECT DECODE(a)", None]
    results = translate(spark, "VIEW", sources, stub_model)

    assert [(result.translated_by, result.status) for result in results] == [
        ("rules", "converted"),
        ("model", "converted"),
        ("rules", "needs_review"),
        (None, "pending"),
    ]
    assert results[1].target_code == "CREATE OR ALTER VIEW v AS SELECT 2"


def test_masking_round_trips_even_for_malformed_code(spark):
    sources = [
        "",
        "'",
        "a 'é''' /* b\n*/ -- c",
        "'open -- x",
        "/* open",
        "a - b / c ''",
        None,
    ]
    assert (
        evaluate(
            spark,
            lambda code: unmask_strings_and_comments(mask_strings_and_comments(code)),
            "string",
            sources,
        )
        == sources
    )


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_translation_covers_all_source_objects_and_preserves_approval(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    _, expected = run_sql(
        data_dir,
        """
        SELECT object_id, approved IS TRUE, (trim(code_text) <> '') IS TRUE
        FROM code_objects WHERE db_side = 'source'
        """,
    )
    df = code_translation(spark, data_dir)
    assert_rows_equal(
        df.selectExpr("object_id", "approved", "status <> 'pending'"), expected
    )
