"""Tests for relational sources and sinks using an embedded database. URLs and passwords are dummy values."""

import datetime as dt
import math
import subprocess
import sys
import zipfile
from decimal import Decimal
from pathlib import Path

import pytest
from starmill.sinks.types import UnsupportedColumnError, apply_type_policy
from tests.support import frame, select, to_tuples

ROW_SCHEMA = "row_id string, number long, day date, text string"
ROWS = [
    (None, None, None, None),
    ("", -(2**63), dt.date(1900, 1, 1), ""),
    ("it's", 2**63 - 1, dt.date(9999, 12, 31), "long \U0001f600\n" * 9_000),
    *[("same ", 0, dt.date(2023, 3, 12), "trailing ")] * 12,
    *((f"k{n}", n, dt.date(2023, 1, n), "x") for n in range(1, 21)),
]


STUB_LOAD_SCRIPT = """
import sys
from starmill.session import build_session
from starmill.sinks.database import DatabaseTarget
from starmill.sources.jdbc import Database

spark = build_session("local[1]", {"spark.jars": sys.argv[1], "spark.sql.warehouse.dir": sys.argv[2]})
database = Database("jdbc:postgresql://stub.invalid/", {"driver": "StubDriver"})
DatabaseTarget(spark, database).replace("t", spark.range(1))
"""


def test_jdbc_driver_is_loaded_from_spark_jars(spark, tmp_path):
    # Compile a stub JDBC driver. Loading its JAR requires a separate Spark session.
    compiler = spark.sparkContext._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook("""
        import java.sql.*;
        import java.util.Properties;
        public class StubDriver implements Driver {
            public Connection connect(String url, Properties login) throws SQLException {
                if (acceptsURL(url)) throw new SQLException("reached the stub");
                return null;
            }
            public boolean acceptsURL(String url) { return url.contains("stub.invalid"); }
            public DriverPropertyInfo[] getPropertyInfo(String url, Properties login) { return null; }
            public int getMajorVersion() { return 1; }
            public int getMinorVersion() { return 0; }
            public boolean jdbcCompliant() { return false; }
            public java.util.logging.Logger getParentLogger() { return null; }
        }""")
    with zipfile.ZipFile(tmp_path / "stub.jar", "w") as jar:
        jar.writestr("StubDriver.class", compiler.getBytecodes()["StubDriver"])
    command = [sys.executable, "-c", STUB_LOAD_SCRIPT, jar.filename, tmp_path]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert "java.sql.SQLException: reached the stub" in result.stderr


def test_type_policy_casts_numeric_types_to_decimal(spark):
    day = dt.date(2023, 3, 1)
    schema_ddl = "a boolean, b tinyint, c smallint, d int, e bigint, f float, g double, h string, i date"
    converted_df = apply_type_policy(
        frame(
            spark,
            schema_ddl,
            [(True, -128, 32767, -(2**31), 2**63 - 1, 1.23455, -1.23455, "t", day)],
        )
    )
    decimal_specs = ["1,0", "3,0", "5,0", "10,0", "19,0", "19,4", "19,4"]
    assert [dtype for _, dtype in converted_df.dtypes] == [
        *(f"decimal({spec})" for spec in decimal_specs),
        "string",
        "date",
    ]
    assert to_tuples(converted_df) == [
        (
            1,
            -128,
            32767,
            -(2**31),
            2**63 - 1,
            Decimal("1.2346"),
            Decimal("-1.2346"),
            "t",
            day,
        )
    ]


def test_type_policy_rejects_nested_columns(spark):
    with pytest.raises(UnsupportedColumnError) as exc_info:
        apply_type_policy(
            spark.sql(
                "SELECT 1 AS plain, struct(1) AS a, array(1) AS b, map(1, 1) AS c"
            )
        )
    assert exc_info.value.columns == ["a", "b", "c"]
