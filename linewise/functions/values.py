"""Expressions for records whose value may be an integer, text or nothing.

The input tables keep a record's value in two columns, ``value_int`` and
``value_str``, at most one of them set.  Merging such records must never
coerce one type into the other (in ANSI mode ``bigint`` union ``string``
casts the text to a number and fails on words), so a merged value is carried
as its text plus the name of its runtime type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runtime type names, as Spark's typeof() spells them.
BIGINT = "bigint"
STRING = "string"
VOID = "void"


def value_text(value_int: str = "value_int", value_str: str = "value_str") -> Column:
    """Decimal text of the integer when set, else the text as stored, else null."""
    return F.coalesce(F.col(value_int).cast("string"), F.col(value_str))


def value_type(value_int: str = "value_int", value_str: str = "value_str") -> Column:
    """'bigint' when the integer is set, 'string' when only text is, else 'void'."""
    return (
        F.when(F.col(value_int).isNotNull(), F.lit(BIGINT))
        .when(F.col(value_str).isNotNull(), F.lit(STRING))
        .otherwise(F.lit(VOID))
    )


def audit_line(value: Column | str, vtype: Column | str) -> Column:
    """The audit line ``Rx: <value> (<type>)``, with 'null' for a null value."""
    v = F.col(value) if isinstance(value, str) else value
    t = F.col(vtype) if isinstance(vtype, str) else vtype
    return F.concat(F.lit("Rx: "), F.coalesce(v, F.lit("null")), F.lit(" ("), t, F.lit(")"))
