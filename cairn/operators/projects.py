"""Project definitions: resolving cell references, impact of an import, constraints.

A project is an ordered list of (file, cell name) references. Resolution matches them to
ingested code cells exactly (trailing spaces and case count).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.columns import new_id, starts_with_ignoring_case
from cairn.operators.documents import extract_parameters
from cairn.operators.sync import replace_where
from cairn.session import checkpointed

# A table name of two or more parts behind a word that introduces one. The lookahead lets
# every such word be tried, also inside a name found before it.
_PART = r"(?:[A-Za-z0-9_]+|\[[^\]]*\])"
TABLE_REFERENCE = (r"(?<![A-Za-z0-9_])(?=(?i:from|join|using|into|insert|update|delete|merge|table)"
                   rf"\s+({_PART}(?:\.{_PART})+))")

REFERENCE = ["project_name", "full_name", "cell_name", "sequence_number"]


def _code(cells: DataFrame) -> DataFrame:
    return cells.filter(F.col("cell_type") == "code")


def project_ids(projects: DataFrame) -> DataFrame:
    """One id per project name (the smallest, should a name be registered twice)."""
    return projects.groupBy("project_name").agg(F.min("project_id").alias("project_id"))


def resolve_references(project_cells: DataFrame, projects: DataFrame,
                       cells: DataFrame) -> DataFrame:
    """Every distinct reference with its resolved cell (lowest index on ties).

    Columns: project_id, the reference, cell_index, code, connection, resolved.
    """
    refs = project_cells.select(*REFERENCE).distinct()
    targets = (_code(cells).filter(F.col("cell_name").isNotNull())
               .groupBy("full_name", "cell_name")
               .agg(F.min_by(F.struct("cell_index", "code", "connection"), "cell_index")
                    .alias("_c")))
    return (refs.join(targets, ["full_name", "cell_name"], "left")
            .join(project_ids(projects), "project_name", "left")
            .select("project_id", "project_name", "sequence_number", "full_name",
                    "cell_name", F.col("_c.cell_index").alias("cell_index"),
                    F.col("_c.code").alias("code"),
                    F.col("_c.connection").alias("connection"),
                    F.col("_c").isNotNull().alias("resolved")))


def project_import(project_cells: DataFrame, projects: DataFrame, cells: DataFrame) -> DataFrame:
    """A project's packages: each reference with its resolved cell's index and code."""
    return resolve_references(project_cells, projects, cells).drop("connection")


def unresolved_references(resolution: DataFrame, cells: DataFrame) -> DataFrame:
    """References that resolve to nothing, with the reason: no such file or no such cell."""
    known = _code(cells).select("full_name").distinct().withColumn("_file", F.lit(True))
    return (resolution.filter(~F.col("resolved")).join(known, "full_name", "left")
            .select("project_name", "sequence_number", "full_name", "cell_name",
                    F.when(F.col("_file").isNull(), "no_file").otherwise("no_cell")
                    .alias("reason")))


def project_objects(resolution: DataFrame) -> DataFrame:
    """Reusable objects each project depends on: its packages and its connections."""
    ok = resolution.filter("resolved")
    packages = ok.select("project_name", F.lit("package").alias("kind"),
                         F.concat_ws("|", "full_name", "cell_name").alias("name"), "code")
    connections = (ok.filter(F.col("connection").isNotNull())
                   .select("project_name", F.lit("connection").alias("kind"),
                           F.col("connection").alias("name"),
                           F.lit(None).cast("string").alias("code")))
    return packages.unionByName(connections).distinct()


def _impact(incoming: DataFrame, deployed: DataFrame, key: list[str],
            value: str) -> DataFrame:
    """Per project and ``key`` on either side: the values of both sides, whether the import adds,
    removes or changes it, and the other projects that have the key after the import.

    Both sides are read once and meet in one aggregate; projects that share a key are listed
    per key, never by pairing projects.
    """
    rows = incoming.withColumn("_new", F.lit(True)).unionByName(
        deployed.withColumn("_new", F.lit(False)))
    users = F.collect_set(F.when(F.col("_new"), F.col("project_name"))).over(
        Window.partitionBy(*key))
    side = lambda new: F.max(F.when(F.col("_new") == new, F.struct(value)))
    both = rows.withColumn("_users", users).groupBy("project_name", *key).agg(
        side(True).alias("incoming"), side(False).alias("deployed"),
        F.first("_users").alias("_users"))
    status = (F.when(F.col("deployed").isNull(), "new").when(F.col("incoming").isNull(), "removed")
              .when(F.col("incoming") != F.col("deployed"), "changed").otherwise("unchanged"))
    others = F.array_sort(F.array_remove("_users", F.col("project_name")))
    return both.select("project_name", *key, status.alias("status"),
                       F.col(f"incoming.{value}").alias("incoming"),
                       F.col(f"deployed.{value}").alias("deployed"), others.alias("other_projects"))


def impact_check(incoming: DataFrame, deployed: DataFrame) -> DataFrame:
    """How an import changes each project's objects, and who else uses them.

    ``incoming`` and ``deployed`` are reference resolutions against the new and the
    currently deployed cells. Each (project, kind, name) is new, removed, changed (a
    package whose code differs) or unchanged; ``other_projects`` lists the other projects
    using the same object after the import.
    """
    return _impact(project_objects(incoming), project_objects(deployed), ["kind", "name"],
                   "code").drop("incoming", "deployed")


def project_parameters(resolution: DataFrame, cells: DataFrame) -> DataFrame:
    """Names of the parameters in each project's resolved cells, with their defaults.

    System values are none. Code is searched once per cell, however many projects use it.
    """
    used = resolution.where("resolved").select("project_name", "full_name", "cell_index").distinct()
    return (used.join(extract_parameters(cells).where("NOT is_system"), ["full_name", "cell_index"])
            .groupBy("project_name", F.col("name").alias("parameter_name"))
            .agg(F.array_sort(F.collect_set("default_value")).alias("defaults")))


def parameter_impact(incoming: DataFrame, deployed: DataFrame) -> DataFrame:
    """How an import changes the parameters of each project, given ``project_parameters`` of
    both sides: new, removed, changed (other defaults) or unchanged."""
    none = F.array().cast("array<string>")
    return _impact(incoming, deployed, ["parameter_name"], "defaults").select(
        "project_name", "parameter_name", "status",
        F.coalesce("deployed", none).alias("deployed_defaults"),
        F.coalesce("incoming", none).alias("incoming_defaults"), "other_projects")


def table_references(code: Column) -> Column:
    """Distinct (table_schema, table_name) pairs that code names, lower-cased."""
    def part(name, group):
        text = F.regexp_extract(name, rf"({_PART})\.({_PART})$", group)
        return F.lower(F.regexp_replace(text, r"(?s)^\[(.*)\]$", "$1"))

    return F.array_distinct(F.transform(
        F.regexp_extract_all(code, F.lit(TABLE_REFERENCE), 1),
        lambda name: F.struct(part(name, 1).alias("table_schema"),
                              part(name, 2).alias("table_name"))))


def changed_table_users(packages: DataFrame, cells: DataFrame, changed: DataFrame) -> DataFrame:
    """Per project and changed table that its cells name: the cells, and the databases in
    which a table of that name changed. Code is searched once per cell, not per project."""
    pair = ["table_schema", "table_name"]
    names = (changed.select("server_name", "database_name", *[F.lower(c).alias(c) for c in pair])
             .distinct().groupBy(*pair).agg(F.count("*").alias("n_databases")))
    named = _code(cells).select("full_name", "cell_index",
                                F.inline(table_references(F.col("code"))))
    used = packages.where("resolved").select("project_name", "full_name", "cell_index").distinct()
    return (used.join(named.join(names, pair), ["full_name", "cell_index"])
            .groupBy("project_name", *pair)
            .agg(F.count("*").alias("n_cells"), F.first("n_databases").alias("n_databases")))


def connection_usage(cells: DataFrame, resolution: DataFrame) -> DataFrame:
    """Per connection named in cell metadata: cells, files and dependent projects."""
    named = _code(cells).filter(F.col("connection").isNotNull())
    usage = named.groupBy("connection").agg(F.count("*").alias("n_cells"),
                                            F.countDistinct("full_name").alias("n_files"))
    users = (resolution.filter(F.col("resolved") & F.col("connection").isNotNull())
             .groupBy("connection")
             .agg(F.array_sort(F.collect_set("project_name")).alias("projects")))
    return (usage.join(users, "connection", "left")
            .select("connection", "n_cells", "n_files",
                    F.coalesce("projects", F.array().cast("array<string>")).alias("projects")))


def dependency_groups(links: DataFrame) -> DataFrame:
    """Connected components of projects linked through shared resources.

    ``links`` holds (project_name, resource) pairs; projects sharing a resource are
    linked. Labels start as the project's own name. Each round offers every project, and
    the project it is labelled with, the smallest label among projects sharing a resource,
    and then replaces each label by that label's own label. So the reach of a label doubles
    and the rounds grow with the logarithm of the longest chain of links. Each round is
    checkpointed so the lineage stays short. Returns project_name, group_name (smallest name
    in the group) and group_size.
    """
    links = checkpointed(links.select("project_name", "resource").distinct())
    labels = checkpointed(links.select("project_name").distinct()
                          .withColumn("label", F.col("project_name")))
    moved = True
    while moved:
        labelled = links.where("resource IS NOT NULL").join(labels, "project_name")
        least = labelled.groupBy("resource").agg(F.min("label").alias("offer"))
        offers = (labelled.join(least, "resource").where("offer < label")
                  .select(F.explode(F.array("project_name", "label")).alias("project_name"), "offer")
                  .groupBy("project_name").agg(F.min("offer").alias("offer")))
        hooked = labels.join(offers, "project_name", "left").select(
            "project_name", F.col("label").alias("old"), F.least("label", "offer").alias("label"))
        roots = hooked.select(F.col("project_name").alias("label"), F.col("label").alias("root"))
        labels = checkpointed(hooked.join(roots, "label").select(
            "project_name", F.col("root").alias("label"), (F.col("root") < F.col("old")).alias("moved")))
        moved = not labels.where("moved").isEmpty()
        labels = labels.drop("moved")
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    return (labels.join(sizes, "label")
            .select("project_name", F.col("label").alias("group_name"), "group_size"))


def peer_constraints(projects: DataFrame, prefix: str, rule_id,
                     wait_quantity: int = 1, wait_unit: str = "Minutes") -> DataFrame:
    """One no-concurrent-run constraint per project of a family, listing all its ids.

    The family's id list is one global aggregate (bounded by the family's size) joined to
    every member, which is the one-row side of the join. ``rule_id`` is a number or the
    one-row frame of ``rule_lookup``; a missing rule gives a NULL rule id.
    """
    family = projects.filter(starts_with_ignoring_case("project_name", prefix)) \
        .select("project_id").distinct()
    listed = family.agg(F.array_join(
        F.transform(F.array_sort(F.collect_list("project_id")), lambda x: x.cast("string")),
        ",").alias("referenced_projects"))
    if isinstance(rule_id, DataFrame):
        listed = listed.crossJoin(rule_id.select(F.col("rule_id").alias("_rule")).limit(1)
                                  .unionByName(listed.sparkSession.createDataFrame(
                                      [(None,)], "_rule int")).groupBy()
                                  .agg(F.first("_rule", ignorenulls=True).alias("_rule")))
        rule = F.col("_rule")
    else:
        rule = F.lit(rule_id)
    return (family.crossJoin(F.broadcast(listed))
            .select(new_id().alias("id"), F.lit(wait_quantity).cast("int")
                    .alias("wait_time_quantity"), F.lit(wait_unit).alias("wait_time_unit"),
                    "project_id", rule.cast("int").alias("rule_id"),
                    "referenced_projects", F.lit(None).cast("int").alias("rule_quantity"),
                    F.lit(None).cast("string").alias("rule_date_part")))


def rule_lookup(rules: DataFrame, rule: str, qualifier: str | None = None) -> DataFrame:
    """The id of a named rule as a frame of at most one row (column ``rule_id``).

    Like a scalar subquery, a missing rule gives no row, so a delete keyed on it deletes
    nothing and a constraint built from it gets a NULL rule id; two matching rules are an
    error rather than a silent choice.
    """
    hit = rules.filter(F.col("rule") == rule)
    if qualifier is not None:
        hit = hit.filter(F.col("rule_qualifier") == qualifier)
    counted = hit.select("rule_id", F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"))
    return counted.filter(F.when(F.col("_n") > 1, F.raise_error(
        F.lit(f"rule {rule!r} matches several rules"))).otherwise(F.lit(True))).select("rule_id")


def delete_by_lookup(constraints: DataFrame, projects: DataFrame, prefix: str,
                     rule_id) -> DataFrame:
    """Constraint rows kept after deleting the rule's rows of the family's projects.

    ``rule_id`` is a number or the one-row frame of ``rule_lookup``.
    """
    family = (projects.filter(starts_with_ignoring_case("project_name", prefix))
              .select("project_id").distinct())
    if isinstance(rule_id, DataFrame):
        family = family.crossJoin(F.broadcast(rule_id.select(F.col("rule_id").cast("int"))))
    else:
        family = family.withColumn("rule_id", F.lit(rule_id))
    return constraints.join(family, ["project_id", "rule_id"], "left_anti")


def replace_project_cells(project_cells: DataFrame, rows: DataFrame, prefix: str) -> DataFrame:
    """Definitions of projects outside the family, plus the family's new rows."""
    return replace_where(project_cells, rows,
                         starts_with_ignoring_case("project_name", prefix))
