"""Named tables in the session catalog: external tables over delimited files, managed tables, loads.

External tables keep their files: dropping one removes only its catalog entries. Loads append
into the named table itself with ``insertInto``, so a second load of the same file appends again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StructField

from strata.functions.fields import STRICT_INTEGER
from strata.sources.delimited import as_schema, conform, parse_delimited


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _columns(schema, comments: dict[str, str] | None) -> str:
    comments = comments or {}
    out = []
    for f in as_schema(schema).fields:
        col = f"`{f.name.lower()}` {f.dataType.simpleString()}"
        if f.name in comments:
            col += f" COMMENT {_quote(comments[f.name])}"
        out.append(col)
    return ", ".join(out)


# A byte-order mark that opens a line and a carriage return that ends it.
_ENDS = "^\\x{FEFF}|\\r\\z"


def _typed(field: StructField, place: int) -> str:
    """SQL of the field at ``place`` in ``parts`` as the type of its column."""
    raw = f"nullif(get(parts, {place}), '')"
    typed = f"try_cast({raw} AS {field.dataType.simpleString()})"
    if isinstance(field.dataType, IntegralType):
        return f"CASE WHEN {raw} RLIKE {_quote(STRICT_INTEGER)} THEN {typed} END"
    return typed


def create_external(spark: SparkSession, name: str, schema, path: str, sep: str = "::",
                    comment: str | None = None, column_comments: dict[str, str] | None = None,
                    encoding: str = "UTF-8") -> None:
    """Declare ``name`` over the ``sep``-delimited text files at ``path``, which stay in place.

    The table ``<name>_lines`` holds the files' lines, and ``name`` is a view of them that follows the
    rules of ``parse_delimited``. ``encoding`` is as in ``read_lines``.
    """
    comments = column_comments or {}
    about = f" COMMENT {_quote(comment)}" if comment else ""
    value = "value" if encoding.upper() == "UTF-8" else f"decode(CAST(value AS binary), {_quote(encoding)})"
    fields = as_schema(schema).fields
    columns = ", ".join(f"`{f.name.lower()}`" + (f" COMMENT {_quote(comments[f.name])}" if f.name in comments else "")
                        for f in fields)
    spark.sql(f"CREATE TABLE {name}_lines (value string) USING text OPTIONS (lineSep '\\n', "
              f"recursiveFileLookup 'true') LOCATION {_quote(path)}{about}")
    spark.sql(f"CREATE VIEW {name} ({columns}){about} AS "
              f"SELECT {', '.join(f'{_typed(f, i)} AS `{f.name}`' for i, f in enumerate(fields))} FROM ("
              f"SELECT split(line, {_quote(chr(92) + 'Q' + sep + chr(92) + 'E')}, -1) AS parts FROM ("
              f"SELECT regexp_replace({value}, {_quote(_ENDS)}, '') AS line FROM {name}_lines) WHERE line != '')")


def drop_external(spark: SparkSession, name: str) -> None:
    """Remove a table made by ``create_external`` from the catalog; its files stay."""
    spark.sql(f"DROP VIEW {name}")
    spark.sql(f"DROP TABLE {name}_lines")


def create_managed(spark: SparkSession, name: str, schema, location: str | None = None,
                   comment: str | None = None) -> None:
    """Create Parquet table ``name`` with lower-cased column names, optionally at ``location``."""
    where = f" LOCATION {_quote(location)}" if location else ""
    table_comment = f" COMMENT {_quote(comment)}" if comment else ""
    spark.sql(f"CREATE TABLE {name} ({_columns(schema, None)}) USING parquet{where}{table_comment}")


def load_into(spark: SparkSession, name: str, lines: DataFrame, sep: str = "::",
              widths: dict[str, int] | None = None) -> None:
    """Append the ``sep``-delimited ``lines`` (column ``value``) to table ``name``.

    Rows are parsed by the table's own schema and cut to the declared ``widths``.
    """
    schema = spark.table(name).schema
    rows = parse_delimited(lines, schema, sep)
    if widths:
        rows = conform(rows, widths)
    rows.write.insertInto(name)
