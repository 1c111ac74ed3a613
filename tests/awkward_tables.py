"""Generate small, seeded random tables that consist almost entirely of edge-case values.

All names, addresses, card numbers and malformed strings are synthetic test data.
"""

import os
import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INFINITY = float("nan"), float("inf")
NOW = datetime(2025, 3, 31, 12)
TICK = timedelta(microseconds=1)


def words(text):
    """Split a string on semicolons, preserving whitespace."""
    return text.split(";")


TEXTS = [
    None,
    *words(r'; ;   ;NULL;\N;a;a ; a;A;a|b;"q";%7C;#x;\;007;+1.50;-0.00;1.;é;??;😀b'),
]
TEXTS += ["12\n", "a\r\nb", "a\t", "\0", "\N{BYTE ORDER MARK}a"]
NOTES = [*TEXTS, "x" * 200, "x" * 201, "😀" * 200, "x" * 200 + " "]
AMOUNTS = words(
    "0;0.005;-0.005;0.0049;12.5;100;99999999.99;99999999.9949;99999999.995;-1e13"
)
LAST_LOAD = datetime(2025, 3, 1)
TIMES = [
    None,
    datetime(1900, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    LAST_LOAD,
]
TIMES += [
    LAST_LOAD + TICK,
    datetime(2025, 3, 9, 2, 30),
    datetime(2199, 12, 31, 1, 2, 3, 40),
]
NUMBER_TEXTS = [
    None,
    "1\n",
    "\t1",
    "9" * 38,
    "9" * 39,
    "9" * 400,
    "0." + "0" * 50 + "3",
]
NUMBER_TEXTS += words(
    "; ;0;1; 1 ;01;+5;-0;1.;.5;1e3;1,000;NaN;٣;0.005;-12.345;99999999.99;99999999.991;"
    "99999999.995;32767;32767.0;32767.01;-32768;-32769;2147483647;2147483648;-2147483648;0.0030"
)
DATE_TEXTS = [None, "2020-01-01\n"] + words(
    "; ;2024-02-29;2023-02-29; 1999-12-31 ;1900-02-29;1582-10-10;0001-01-01;9999-12-31;0000-01-01;"
    "-0001-01-01;10000-01-01;02024-02-29;02023-02-29;2024-1-1;2024-13-01;2024-00-10;2024;x"
)
RESUMES = [None] + words(
    ";plain é text;ann@mail.example, bob+x@a.b.example.;a@b.cd_e@f.gh;a@b.c;@@x@y.zz9;"
    "4000-0000-0000-0002 and 4000000000000002000;000-00-0000;555.555.0100/555 555-0101;"
    "555-555-0100@mail.example;[REDACTED]"
)
SCHEMAS = ["one", "One", "two"]
TABLES = words("t;T; t ;orders;ORDERS;OrderLine;é;É;a]b;x1;x2;x3;x4;x5;x6;x7;x8;x9;_")
COLUMNS = words(
    "id;ID;paid;order_id;OrderId;order id; id ;fooXMLData;a1B;x_TMP;__;éA;Élan;a#"
)
TYPES = words(
    "NUMBER;number(5); NUMBER(10, 2) ;NUMBER(5,-2);DECIMAL;decimal(10,2);DECIMAL(10);NUMERIC(x);"
    "INT;int ;FLOAT(53);VARCHAR2(30 BYTE);VARCHAR2;NVARCHAR;NVARCHAR(MAX);nvarchar(10);CHAR();"
    "RAW(16);VARBINARY(10);LONG RAW;TIMESTAMP(6);TIMESTAMP(6) WITH TIME ZONE;DATETIMEOFFSET(7);"
    "INTERVAL DAY(2) TO SECOND(6);BFILE;MONEY;DATE;mystery;"
)
CONFIDENCES = [None, "0.94" + "9" * 50, "1." + "0" * 50 + "1", "9" * 60, "-" + "9" * 60]
CONFIDENCES += words(
    ";NaN;85%;0.95; 9.5 ;95;+080;8;1;1.0;10;10.5;100;101;-3;0.6;5.99;.5;0"
)
STATES = [None, ""] + words(
    "DRAFT; draft ;ANALYZING;AWAITING_APPROVAL;APPROVED;DRY_RUN;RUNNING;running;FAILED;LOST"
)
DOCUMENTS = [None, '{"a": "\t"}', '{"a":\n1}'] + words(
    r""";{};[]; [1, 2.5e-3, true, null] ;{"a": 1, "a": 2};{"a": "\"é"};{'a': 1};{a: 1};"""
    r"""12;"text";null;{}{};{} x;[1,];[01];[1.];[NaN];{"a" 1};{1: 2};["\x"];[[];[]];[],[];"""
    r"""[],"end"]"""
)
CHECKS = [None] + words(
    ";Row Count Match;Row Count Match (t); Row Count Match;row count match;Checksum Match (t);"
    "Null PK (t.id);NULL Count (t.a);MIN(t.a);MAX (t.a);MAXIMUM;Max String Length (t.a);SUM;(x)"
)
REPORTED_TABLES = [None, *words("; ;_SUMMARY; _summary;t;T ;u;v;w")]
STATUSES = [
    None,
    *words("Succeeded;Failed;Failed;failed;Cancelled;Queued;Success;Forbidden"),
]


def write_edge_case_tables(output_dir, rows, seed=1):
    """Write all tables with about `rows` rows each, using the sample tables' schemas."""
    sample_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"
    for name, records in _TableGenerator(rows, seed).all().items():
        schema = pq.read_schema(sample_dir / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(records, schema), Path(output_dir) / f"{name}.parquet"
        )
    return str(output_dir)


class _TableGenerator:
    def __init__(self, rows, seed):
        self.random = random.Random(seed)
        self.ids = range(rows)
        self.order_ids = [row_id * 12_500 - 100_000 for row_id in self.ids]

    def all(self):
        orders = self.orders()
        customers = self.customers()
        return {
            "src_orders": orders,
            "tgt_orders": self.target_orders(orders),
            "order_deltas": self.order_deltas(),
            "src_customers": customers,
            "tgt_customers": [
                self.altered(row, email=TEXTS, city=TEXTS) for row in customers
            ],
            "src_employees": self.employees(),
            "catalog_columns": self.catalog(),
            "column_mappings": self.mappings(),
            "code_objects": self.code_objects(),
            "run_reports": self.run_reports(),
            "audit_log": self.audit_log(),
            "service_log": self.service_log(),
            **self.sales(),
        }

    def draw(self, **pools):
        """Generate one value per column by sampling its list or calling its function."""
        return {
            name: pool() if callable(pool) else self.random.choice(pool)
            for name, pool in pools.items()
        }

    def numbered(self, id_column, **pools):
        return [{id_column: row_id, **self.draw(**pools)} for row_id in self.ids]

    def entries(self, max_length, **pools):
        """Return a factory for random struct arrays that may be null, empty or contain nulls."""

        def generate_array():
            length = self.random.randint(-1, max_length)
            entries = [
                self.draw(**pools) if self.chance(0.9) else None for _ in range(length)
            ]
            return None if length < 0 else entries

        return generate_array

    def chance(self, probability):
        return self.random.random() < probability

    def altered(self, row, **pools):
        return row | {
            name: value
            for name, value in self.draw(**pools).items()
            if self.chance(0.1)
        }

    def with_copies(self, rows):
        return rows + [row for row in rows if self.chance(0.2)]

    def order_values(self):
        return self.draw(
            customer_id=[-1, 1, 2, 10**12],
            product_id=[1, 2**62],
            order_date=TIMES,
            quantity=[None, -(2**31), -1, 0, 9999, 10_000],
            total_amount=[None, *map(Decimal, AMOUNTS)],
            order_status=TEXTS,
            notes=NOTES,
            last_modified=TIMES,
            row_scn=[-1, 0, 9_000_000_000, 9_000_000_001, 9_000_000_002],
        )

    def orders(self):
        return [
            {"order_id": order_id, **self.order_values()} for order_id in self.order_ids
        ]

    def target_orders(self, orders):
        def to_target_row(order):
            amount = order["total_amount"]
            in_range = amount is not None and abs(amount) < Decimal("99999999.995")
            rounded = (
                amount.quantize(Decimal("0.01"), ROUND_HALF_UP) if in_range else None
            )
            return self.altered(
                {
                    **order,
                    "total_amount": rounded,
                    **self.draw(load_batch=[None, 1, 2]),
                },
                order_id=[None, 7, *self.order_ids[:2]],
                customer_id=[None, 1],
                order_date=TIMES,
                order_status=TEXTS,
                notes=NOTES,
            )

        return [
            to_target_row(order)
            for order in self.with_copies(orders)
            if self.chance(0.8)
        ]

    def order_deltas(self):
        changes = self.numbered(
            "change_id",
            order_id=[None, 8, 9, *self.order_ids[:40]],
            sales_channel=TEXTS,
            landed_at=[
                LAST_LOAD + timedelta(hours=12 * step) for step in (-1, 0, 1, 2, 9)
            ],
        )
        return self.with_copies([change | self.order_values() for change in changes])

    def customers(self):
        return self.numbered(
            "customer_id",
            customer_name=NOTES[1:],
            email=TEXTS,
            city=TEXTS,
            created_date=TIMES[1:],
            phone=TEXTS,
            credit_limit=NUMBER_TEXTS,
            birth_date=DATE_TEXTS,
            is_active=[None, "", "0", " 1"]
            + (["true", "01"] if self.chance(0.5) else []),
            loyalty_points=NUMBER_TEXTS,
            postal_code=[None, "-120", "+3.500", "0.25"],
        )

    def employees(self):
        return self.numbered(
            "employee_id",
            first_name=TEXTS,
            last_name=TEXTS[1:],
            email=TEXTS[1:],
            phone_number=TEXTS,
            hire_date=TIMES[1:],
            job_code=TEXTS[1:],
            salary=[None, *map(Decimal, words("0;0.75;-1200.5;12300.5;999999.99"))],
            commission_pct=[None, *map(Decimal, words("0;0.9;0.95;-0.15"))],
            manager_id=[None] * 6 + [-5] * 3 + list(self.ids),
            department_id=[None, 1, 1, 1, *self.ids[:60]],
            review_score=[None, NAN, INFINITY, -INFINITY, 0.0, -0.0, 2.5],
            annual_bonus=NUMBER_TEXTS,
            notice_seconds=[None, 0, -7, 86_399, 131_445, -(2**63), 2**63 - 1, 2**62],
            badge=[None, b"", b"\x00\xff", b"a"],
            resume_text=RESUMES,
        )

    def catalog(self):
        return self.numbered(
            "entry_id",
            schema_name=SCHEMAS,
            db_side=["source", "source", "target", "target", "SOURCE"],
            table_name=TABLES,
            column_name=COLUMNS,
            ordinal_position=[1, 2, 3],
            data_type=TYPES,
            data_length=[None, -1, 0, 10, 4000, 4001],
            data_precision=[None, 0, 4, 9, 10, 18, 19],
            data_scale=[None, 0, 2, -2],
            is_nullable=[None, "", "Y", "N", "yes", "NO"],
            table_rows=[None, -1, 0, 5, 9],
            key_refs=self.entries(
                3,
                constraint_name=[None, "k", "K"],
                constraint_type=[None, "P", "R", "R", "r"],
                key_position=[None, 1, 2],
                referenced_table=[None, "gone", *TABLES],
            ),
            index_names=[None, [], [None], ["i", "I", "i"], ["j"]],
        )

    def mappings(self):
        return self.numbered(
            "mapping_id",
            schema_name=SCHEMAS,
            source_table=TABLES[:9],
            source_column=COLUMNS,
            source_type=TYPES,
            target_table=TABLES[:9],
            target_column=COLUMNS[:8],
            target_type=[None, *TYPES],
            is_nullable=[None, "Y", "N", "n"],
            risk=[None, "Low", "Low", " low", "MEDIUM", "High ", "unknown"],
            confidence=CONFIDENCES,
            review_status=[None, "Compatible", "Compatible", "compatible"],
            approved=[None, False, True, True],
        )

    def code_objects(self):
        snippets = [
            None,
            "a --x\nb",
            "create\nor  alter\tproc [dbo].[p]",
            "cursor\nc",
            "a/*\n*/b",
        ]
        snippets += words(
            "; ;--only;A B;a /*/ b;ALTER PROCEDURE dbo.P ;CREATE PROCS p;xdbo.p;xp;residual||nvl(;"
            "sys_refcursor x%rowtype s.nextval;execute  immediate;/* -- */ a"
        )
        return self.numbered(
            "object_id",
            schema_name=SCHEMAS,
            db_side=["source", "source", "target"],
            object_name=TABLES,
            object_type=["PROCEDURE", "VIEW"],
            last_ddl_time=TIMES[1:3],
            code_text=snippets,
            draft_text=snippets,
            approved=[None, False, True],
            deploy_status=[None, "deployed", "Deployed", "failed"],
        )

    def run_reports(self):
        counts = [None, 0, 0, 3, 1000, -1]
        return self.numbered(
            "run_id",
            plan_id=[1, 2],
            schema_name=[f"schema_{i}" for i in range(30)],
            load_mode=["append", "upsert", "Upsert"],
            started_at=TIMES[1:],
            table_metrics=self.entries(
                4,
                source_table=REPORTED_TABLES,
                target_table=REPORTED_TABLES,
                rows_read=counts,
                rows_written=counts,
                rows_updated=counts,
                duplicates_skipped=counts,
                failed_rows=counts,
                max_scn=counts,
                duration_sec=[None, NAN, INFINITY, -1.0, 0.0, 0.0005, 2.0, 7.5],
                error_text=[None, None, None, "", "broke off"],
            ),
            check_results=self.entries(
                8,
                table_name=REPORTED_TABLES,
                check_name=CHECKS,
                category=[None, "other", "accuracy", "Accuracy"],
                source_value=TEXTS,
                target_value=TEXTS,
                status=[None, "PASS", "PASS", "PASS", "pass", "FAIL"],
            ),
            warning_texts=[None, [], [], [None], ["a", "b"]],
        )

    def moments(self):
        ages = [timedelta(0), timedelta(hours=1), timedelta(days=1), timedelta(days=7)]
        boundaries = [
            NOW - age + offset for age in ages[1:] for offset in (-TICK, 0 * TICK, TICK)
        ]
        return boundaries + [NOW - timedelta(seconds=150 * step) for step in range(8)]

    def audit_log(self):
        return self.numbered(
            "audit_id",
            plan_id=[None, *range(20)],
            action_name=["STATUS_TRANSITION"] * 4
            + ["PLAN_SAVED"] * 4
            + ["status_transition"],
            actor=["ann", "bob"],
            logged_at=self.moments(),
            new_status=STATES,
            details=DOCUMENTS,
        )

    def service_log(self):
        events = self.numbered(
            "log_id",
            logged_at=self.moments(),
            ingested_at=self.moments(),
            category=words(
                "JobRuns;ActivityRuns;WorkflowRuntime;SecretAudit;QueryStats;Metrics"
            ),
            resource_name=["a", "A"],
            subject_name=[None, "job"] + ["capacity_percent"] * 4,
            operation_name=[None, "Copy", "copy", "SecretGet"],
            plan_id=[None, *range(20)],
            status=STATUSES,
            duration_ms=[None, -5, 0, 1500, 1500, 7],
            rows_read=[None, 0, 10],
            rows_copied=[None, 0, 7],
            metric_value=[None, NAN, INFINITY, 90.0, 89.9, 90.1, 99.0, 85.0, 1e30],
            caller=TEXTS,
            error_text=TEXTS,
        )
        return self.with_copies(events)

    def sales(self):
        join_keys = [-1, *self.ids[:60]]
        line_items = [
            self.draw(
                l_orderkey=join_keys,
                l_partkey=[None, -1, *join_keys],
                l_linenumber=[None, 1, 2],
                l_quantity=[None, 2.0],
            )
            for _ in self.ids
        ]
        return {
            "orders": self.numbered(
                "o_orderkey", o_custkey=[None, 1, 2], o_orderdate=TIMES
            ),
            "lineitem": self.with_copies(line_items),
            "part": self.numbered("p_partkey", p_name=TEXTS, p_retailprice=[None, 9.5]),
        }
