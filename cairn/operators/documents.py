"""Repository documents as data: files to cells, placeholders, parameter binding.

Notebooks and SQL files are parsed with Spark's JSON (variant) and regular-expression
functions, so every file is handled by the executor that reads it; code is treated as
text and never run.

Placeholders take four forms, found left to right, the leftmost alternative winning:

``/*${name}*/default/**/``  comment form, with an inline default
``<#${name}#>default<##>``  script form, with an inline default
``${name}``                 bare form; ``${sys:Name}`` names a system value
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.columns import strip_bom

# The four placeholder forms, in the order they are tried at each position.
PLACEHOLDER = (r"(?s)/\*\$\{([^}]+)\}\*/(.*?)/\*\*/"
               r"|<#\$\{([^}]+)\}#>(.*?)<##>"
               r"|\$\{([^}]+)\}")

CELL_COLUMNS = ["full_name", "cell_index", "cell_type", "cell_name", "code", "connection",
                "pattern", "parse_error"]
FILE_COLUMNS = ["full_name", "base_name", "extension", "last_write_time", "length",
                "contents", "loaded_at"]


def latest_files(files: DataFrame, before=None) -> DataFrame:
    """Per path, the staged row with the greatest ``loaded_at`` (below ``before`` if
    given). The choice combines map-side, so a path loaded many times costs one row per
    task before the shuffle."""
    if before is not None:
        files = files.filter(F.col("loaded_at") < before)
    cols = [c for c in files.columns if c != "full_name"]
    return (files.groupBy("full_name")
            .agg(F.max_by(F.struct(*cols), "loaded_at").alias("_row"))
            .select("full_name", *[F.col(f"_row.{c}").alias(c) for c in cols]))


def last_batch(files: DataFrame) -> Column:
    """The greatest ``loaded_at`` of the staged loads, as a literal of the column's type.

    It is fetched as text: a Python time would pass through the time zone of this process.
    """
    last = files.agg(F.max("loaded_at").cast("string")).first()[0]
    return F.lit(last).cast(files.schema["loaded_at"].dataType)


def _by_extension(files: DataFrame, extension: str) -> DataFrame:
    return (files.filter((F.lower("extension") == extension) & F.col("contents").isNotNull())
            .select("full_name", strip_bom("contents").alias("_text")))


def _heading(source: Column) -> Column:
    """Text of the last heading line of a Markdown source, or NULL."""
    heads = F.regexp_extract_all(source, F.lit(r"(?md)^#+(.*)$"), 1)
    last = F.try_element_at(heads, F.lit(-1))
    return F.regexp_replace(last, r"^\s+|\s+$", "")


def notebook_cells(files: DataFrame, metadata_key: str = "jobcell") -> DataFrame:
    """One row per cell of every notebook file; one error row per unreadable notebook.

    ``source`` may be a string or a list of lines; both give the same code. A code cell's
    name is ``metadata.<key>.cell_name``, else the last heading of the nearest earlier
    Markdown cell that has one.
    """
    text = _by_extension(files, "ipynb")
    doc = F.try_parse_json("_text")
    cells = F.try_variant_get(doc, "$.cells", "array<variant>")
    parsed = text.select("full_name", cells.alias("_cells"))
    meta = f"$.metadata.{metadata_key}"

    def cell_struct(c, i):
        source = F.coalesce(
            F.array_join(F.try_variant_get(c, "$.source", "array<string>"), ""),
            F.try_variant_get(c, "$.source", "string"))
        return F.struct(
            i.cast("int").alias("cell_index"),
            F.try_variant_get(c, "$.cell_type", "string").alias("cell_type"),
            source.alias("code"),
            F.try_variant_get(c, f"{meta}.cell_name", "string").alias("_own_name"),
            F.try_variant_get(c, f"{meta}.connection", "string").alias("connection"),
            F.try_variant_get(c, f"{meta}.pattern", "string").alias("pattern"),
            F.lit(False).alias("parse_error"))

    error = F.struct(F.lit(None).cast("int").alias("cell_index"),
                     F.lit(None).cast("string").alias("cell_type"),
                     F.lit(None).cast("string").alias("code"),
                     F.lit(None).cast("string").alias("_own_name"),
                     F.lit(None).cast("string").alias("connection"),
                     F.lit(None).cast("string").alias("pattern"),
                     F.lit(True).alias("parse_error"))
    rows = F.when(F.col("_cells").isNull(), F.array(error)).otherwise(
        F.transform("_cells", cell_struct))
    flat = parsed.select("full_name", F.inline(rows))
    heading = F.when(F.col("cell_type") == "markdown", _heading(F.col("code")))
    earlier = (Window.partitionBy("full_name").orderBy("cell_index")
               .rowsBetween(Window.unboundedPreceding, -1))
    inherited = F.last(heading, ignorenulls=True).over(earlier)
    name = F.when(F.col("cell_type") == "code",
                  F.coalesce(F.col("_own_name"), inherited))
    return flat.select("full_name", "cell_index", "cell_type", name.alias("cell_name"),
                       "code", "connection", "pattern", "parse_error")


def sql_file_cells(files: DataFrame, metadata_key: str = "jobcell") -> DataFrame:
    """One cell per SQL file, its leading JSON comment header split from the body.

    A header is a leading ``/* ... */`` comment whose text parses as a JSON object with
    an object under ``metadata_key``; otherwise the metadata is NULL and the body is the
    whole text.
    """
    text = _by_extension(files, "sql")
    has_comment = F.col("_text").rlike(r"(?s)^\s*/\*.*?\*/")
    inner = F.regexp_extract("_text", r"(?s)^\s*/\*(.*?)\*/", 1)
    header = F.try_variant_get(F.try_parse_json(inner), f"$.{metadata_key}", "variant")
    is_object = F.startswith(F.schema_of_variant(header), F.lit("OBJECT"))
    valid = has_comment & F.coalesce(is_object, F.lit(False))
    body = F.regexp_replace("_text", r"(?s)^\s*/\*.*?\*/\s*", "")
    with_header = text.select(
        "full_name", F.when(valid, header).alias("_h"),
        F.when(valid, body).otherwise(F.col("_text")).alias("code"))

    def field(name):
        return F.try_variant_get("_h", f"$.{name}", "string").alias(name)

    return with_header.select(
        "full_name", F.lit(0).alias("cell_index"), F.lit("code").alias("cell_type"),
        field("cell_name"), "code", field("connection"), field("pattern"),
        F.lit(False).alias("parse_error"))


def all_cells(files: DataFrame, metadata_key: str = "jobcell") -> DataFrame:
    """Notebook and SQL-file cells of the given file versions."""
    return notebook_cells(files, metadata_key).unionByName(sql_file_cells(files, metadata_key))


def code_cells(cells: DataFrame) -> DataFrame:
    return cells.filter((F.col("cell_type") == "code") & F.col("code").isNotNull())


def _matches(code: Column) -> Column:
    """Array of placeholder structs (text, name, syntax, default) found in ``code``."""
    found = F.regexp_extract_all(code, F.lit(PLACEHOLDER), 0)

    def describe(m):
        syntax = (F.when(F.startswith(m, F.lit("/*${")), F.lit("comment"))
                  .when(F.startswith(m, F.lit("<#${")), F.lit("script"))
                  .otherwise(F.lit("bare")))
        name = F.regexp_extract(m, r"^(?:/\*|<#)?\$\{([^}]+)\}", 1)
        default = (F.when(syntax == "comment",
                          F.regexp_extract(m, r"(?s)^/\*\$\{[^}]+\}\*/(.*)/\*\*/$", 1))
                   .when(syntax == "script",
                         F.regexp_extract(m, r"(?s)^<#\$\{[^}]+\}#>(.*)<##>$", 1)))
        return F.struct(m.alias("text"), name.alias("name"), syntax.alias("syntax"),
                        default.alias("default_value"))

    return F.transform(found, describe)


def extract_parameters(cells: DataFrame, column: str = "code") -> DataFrame:
    """One row per placeholder occurrence in each code cell."""
    c = code_cells(cells)
    return (c.select("full_name", "cell_index",
                     F.posexplode(_matches(F.col(column))).alias("_pos", "_m"))
            .select("full_name", "cell_index", (F.col("_pos") + 1).cast("int").alias("occurrence"),
                    "_m.name", "_m.syntax", "_m.default_value",
                    F.startswith(F.col("_m.name"), F.lit("sys:")).alias("is_system")))


def _values_map(values) -> Column:
    if isinstance(values, Column):
        return values
    if not values:
        return F.create_map().cast("map<string,string>")
    pairs = []
    for k, v in values.items():
        pairs += [F.lit(k), F.lit(str(v))]
    return F.create_map(*pairs)


def _taken_apart(cells: DataFrame, column: str) -> DataFrame:
    """Add the placeholders of each cell and the code between them."""
    return cells.withColumn("_m", _matches(F.col(column))).withColumn(
        "_parts", F.split(F.col(column), PLACEHOLDER, -1))


def _put_together(replacement) -> Column:
    """The code of ``_taken_apart`` with ``replacement(placeholder)`` for each placeholder."""
    pieces = F.zip_with("_m", F.slice("_parts", 2, F.size("_parts")),
                        lambda m, tail: F.concat(replacement(m), tail))
    return F.concat(F.element_at("_parts", 1), F.array_join(pieces, ""))


def reapply_defaults(cells: DataFrame, previous: DataFrame) -> DataFrame:
    """Code cells with the inline defaults that their file had in its previous version.

    A placeholder takes over a default if all cells of the previous version of the same file
    that give its name, in the same syntax, a default give the same one. ``n_replaced`` counts
    the placeholders whose default is now another. All other text stays as it is.
    """
    key = F.concat_ws(":", "syntax", "name")
    known = (extract_parameters(previous).where("default_value IS NOT NULL")
             .groupBy("full_name", key.alias("key"))
             .agg(F.min("default_value").alias("value"), F.max("default_value").alias("other"))
             .where("value = other").groupBy("full_name")
             .agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("_known")))
    c = _taken_apart(code_cells(cells).join(known, "full_name", "left"), "code")

    def new_default(m):
        return F.coalesce(F.try_element_at(F.col("_known"), F.concat_ws(":", m["syntax"], m["name"])),
                          m["default_value"])

    def replacement(m):
        head = F.when(m["syntax"] == "comment", F.concat(F.lit("/*${"), m["name"], F.lit("}*/")))
        head = head.otherwise(F.concat(F.lit("<#${"), m["name"], F.lit("}#>")))
        tail = F.when(m["syntax"] == "comment", "/**/").otherwise("<##>")
        return F.when(m["default_value"].isNull(), m["text"]).otherwise(
            F.concat(head, new_default(m), tail))

    replaced = F.filter("_m", lambda m: new_default(m) != m["default_value"])
    return c.select("full_name", "cell_index", "cell_name", _put_together(replacement).alias("code"),
                    F.size(replaced).cast("long").alias("n_replaced"))


def bind_parameters(cells: DataFrame, values, column: str = "code") -> DataFrame:
    """Substitute values into every code cell in one pass; list unresolved names.

    ``values`` is a dict of name to value, or a map column (for per-row values). A match
    with a value becomes the value, quoted with doubled quotes when its default is a
    quoted literal; a match without a value becomes its default, and a bare match without
    one stays as written and is reported. Substituted text is not scanned again.
    """
    c = _taken_apart(code_cells(cells).withColumn("_vals", _values_map(values)), column)

    def replacement(m):
        value = F.try_element_at(F.col("_vals"), m["name"])
        d = m["default_value"]
        quoted = F.coalesce(F.startswith(d, F.lit("'")) & F.endswith(d, F.lit("'")),
                            F.lit(False))
        with_value = F.when(quoted, F.concat(F.lit("'"), F.replace(value, F.lit("'"), F.lit("''")),
                                             F.lit("'"))).otherwise(value)
        without = F.when(m["syntax"] == "bare", m["text"]).otherwise(d)
        return F.when(value.isNotNull(), with_value).otherwise(without)

    bound = _put_together(replacement)
    missing = F.filter("_m", lambda m: (m["syntax"] == "bare") &
                       F.try_element_at(F.col("_vals"), m["name"]).isNull())
    unresolved = F.array_sort(F.array_distinct(F.transform(missing, lambda m: m["name"])))
    return c.select("full_name", "cell_index", bound.alias("bound_code"),
                    unresolved.alias("unresolved"))


def parameter_usage(parameters: DataFrame) -> DataFrame:
    """Per placeholder name: occurrences, cells, files and distinct inline defaults."""
    return (parameters.groupBy("name")
            .agg(F.count("*").alias("n_occurrences"),
                 F.countDistinct("full_name", "cell_index").alias("n_cells"),
                 F.countDistinct("full_name").alias("n_files"),
                 F.sort_array(F.collect_set("default_value")).alias("defaults"),
                 F.max("is_system").alias("is_system")))
