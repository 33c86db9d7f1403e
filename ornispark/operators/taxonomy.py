"""Versioned taxonomy: loading yearly releases, report_as links, name fixes,
release-to-release changes and lineage, and resolving survey species names.

Taxonomy tables are dimensions of fixed size (thousands of rows per release);
joins against them are left to adaptive execution, which broadcasts them when
their measured size is under the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ornispark.functions.ids import stable_id

CURRENT_RELEASE = 2024


def release(taxa: DataFrame, year: int) -> DataFrame:
    """The distinct rows of one release (exact repeats count once)."""
    return taxa.filter(F.col("release_year") == F.lit(year)).distinct()


def species_lookup(taxa: DataFrame, year: int = CURRENT_RELEASE) -> DataFrame:
    """scientific_name -> species_code of one release; a name under two codes takes the lowest code."""
    return (
        taxa.filter(F.col("release_year") == F.lit(year))
        .groupBy("scientific_name")
        .agg(F.min("species_code").alias("species_code"))
    )


def resolve_species(df: DataFrame, taxa: DataFrame, name_col: str = "sci_name", year: int = CURRENT_RELEASE,
                    how: str = "inner", code_col: str = "species_code") -> DataFrame:
    """Adds the species code that a scientific name resolves to (exact text).

    With how="inner" unresolved rows drop out; with "left" they keep a null code.
    """
    lookup = species_lookup(taxa, year).withColumnRenamed("species_code", code_col)
    base = df.drop(code_col) if code_col in df.columns else df
    return base.join(lookup, base[name_col] == lookup["scientific_name"], how).drop(lookup["scientific_name"])


def taxon_snapshot(taxa: DataFrame, year: int | None = None) -> DataFrame:
    """The taxa of one release, or of the current (latest) release when year is None."""
    latest = taxa.agg(F.max("release_year")).scalar()
    target = latest if year is None else F.lit(year)
    return (
        taxa.filter(F.col("release_year") == target)
        .select("species_code", "scientific_name", "category", F.col("release_year").alias("version_year"))
        .distinct()
        .withColumn("is_current", F.col("version_year") == latest)
    )


def load_taxonomy_release(taxa: DataFrame, year: int) -> dict[str, DataFrame]:
    """One release as taxon entities and versions, with report_as links resolved.

    Entities are keyed by species code, so loading several releases gives one
    entity per code; only the latest release present is current.
    """
    latest = taxa.agg(F.max("release_year")).scalar()
    rows = release(taxa, year)
    codes = rows.select(F.col("species_code").alias("target_code")).distinct()
    versions = (
        rows.join(codes, rows["report_as"] == codes["target_code"], "left")
        .select(
            "species_code",
            F.lit(year).cast("int").alias("version_year"),
            "scientific_name", "primary_com_name", "heb_name", "order_name", "family_name",
            "category", "taxon_order", "report_as",
            F.when(F.col("report_as").isNull(), F.lit(None).cast("boolean"))
            .otherwise(F.col("target_code").isNotNull()).alias("report_as_resolved"),
            (F.lit(year) == latest).alias("is_current"),
        )
        .withColumn("taxon_entity_id", stable_id("taxon_entity", "species_code"))
        .withColumn("taxon_version_id", stable_id("taxon_version", "species_code", "version_year"))
        .withColumn("report_as_version_id",
                    F.when(F.col("report_as_resolved"), stable_id("taxon_version", "report_as", "version_year")))
    )
    entities = versions.select("taxon_entity_id", "species_code").distinct()
    unresolved = versions.filter(~F.col("report_as_resolved")).select(
        "species_code", "report_as", F.lit("report_as code not found in release").alias("reason"))
    return {"versions": versions, "entities": entities, "unresolved": unresolved}


def resolve_report_as(taxa: DataFrame) -> DataFrame:
    """Each taxon's report_as code resolved to the scientific name it reports as, one hop, per release."""
    src = taxa.filter(F.col("report_as").isNotNull()).select("release_year", "species_code", "report_as").distinct()
    tgt = taxa.select(
        F.col("release_year").alias("t_year"), F.col("species_code").alias("t_code"),
        F.col("scientific_name").alias("target_scientific_name")).distinct()
    return src.join(
        tgt, (src["release_year"] == tgt["t_year"]) & (src["report_as"] == tgt["t_code"]), "left"
    ).select("release_year", "species_code", "report_as", "target_scientific_name")


def unresolved_report_as(taxa: DataFrame) -> DataFrame:
    """report_as codes that name no taxon of their own release, with a reason."""
    src = taxa.filter(F.col("report_as").isNotNull()).select("release_year", "species_code", "report_as").distinct()
    codes = taxa.select(F.col("release_year").alias("t_year"), F.col("species_code").alias("t_code")).distinct()
    return src.join(
        codes, (src["release_year"] == codes["t_year"]) & (src["report_as"] == codes["t_code"]), "left_anti"
    ).withColumn("reason", F.lit("report_as code not found in release"))


def remove_orphan_entities(entities: DataFrame, versions: DataFrame) -> dict[str, DataFrame]:
    """Splits entities into those some version refers to and the orphans to delete."""
    refs = versions.select("species_code").distinct()
    return {
        "kept": entities.join(refs, "species_code", "left_semi"),
        "orphans": entities.join(refs, "species_code", "left_anti"),
    }


def close_fix_chains(fixes: DataFrame, old: str = "old_name", new: str = "new_name", max_rounds: int = 64) -> DataFrame:
    """Composes a correction table with itself until no fix applies to a fix's result.

    Each round doubles the chain length resolved, so a chain of n fixes needs
    about log2(n) rounds; the table is a small lookup of fixed size.
    """
    m = fixes.select(F.col(old).alias("old"), F.col(new).alias("new")).distinct().checkpoint()
    for _ in range(max_rounds):
        nxt = m.alias("a").join(m.alias("b"), F.col("a.new") == F.col("b.old"), "left").select(
            F.col("a.old").alias("old"),
            F.when(F.col("b.new").isNotNull() & (F.col("b.old") != F.col("a.old")), F.col("b.new"))
            .otherwise(F.col("a.new")).alias("new"),
        ).checkpoint()
        unchanged = nxt.alias("n").join(m.alias("m"), "old").filter(F.col("n.new") != F.col("m.new")).isEmpty()
        m = nxt
        if unchanged:
            return m
    raise ValueError(f"the corrections don't end after {max_rounds} rounds: some lead back to themselves")


def correct_by_lookup(df: DataFrame, col: str, fixes: DataFrame, before_col: str | None = None) -> DataFrame:
    """Replaces whole values of a column from a correction table whose fixes chain."""
    closed = close_fix_chains(fixes)
    out = df.withColumn(before_col, F.col(col)) if before_col else df
    joined = out.join(closed, out[col] == closed["old"], "left")
    return joined.withColumn(col, F.coalesce(F.col("new"), F.col(col))).drop("old", "new")


def taxonomy_changes(taxa: DataFrame, crosswalk: DataFrame, old_year: int = 2023, new_year: int = 2024) -> DataFrame:
    """Labels each change between two releases as new, deprecated, rename, split or lump."""
    edges = (crosswalk.filter((F.col("from_year") == old_year) & (F.col("to_year") == new_year))
             .select("from_code", "to_code").distinct())
    fan_out = edges.groupBy("from_code").agg(F.count("*").alias("n_out"))
    fan_in = edges.groupBy("to_code").agg(F.count("*").alias("n_in"))
    old = release(taxa, old_year).select(F.col("species_code").alias("from_code"),
                                         F.col("scientific_name").alias("old_name")).distinct()
    new = release(taxa, new_year).select(F.col("species_code").alias("to_code"),
                                         F.col("scientific_name").alias("new_name")).distinct()
    labelled = (
        edges.join(fan_out, "from_code").join(fan_in, "to_code")
        .join(old, "from_code", "left").join(new, "to_code", "left")
        .select(
            "from_code", "to_code",
            F.when(F.col("n_out") >= 2, F.lit("split"))
            .when(F.col("n_in") >= 2, F.lit("lump"))
            .when(~F.col("old_name").eqNullSafe(F.col("new_name")), F.lit("rename"))
            .alias("change_type"),
        )
        .filter(F.col("change_type").isNotNull())
    )
    added = new.select("to_code").distinct().join(edges.select("to_code"), "to_code", "left_anti").select(
        F.lit(None).cast("string").alias("from_code"), "to_code", F.lit("new").alias("change_type"))
    dropped = old.select("from_code").distinct().join(edges.select("from_code"), "from_code", "left_anti").select(
        "from_code", F.lit(None).cast("string").alias("to_code"), F.lit("deprecated").alias("change_type"))
    return labelled.unionByName(added).unionByName(dropped)


def change_log(changes: DataFrame, old_year: int = 2023, new_year: int = 2024) -> DataFrame:
    """The change log with version ids; renames inherit the old version's relations."""
    return changes.select(
        stable_id("taxon_change", "from_code", "to_code").alias("change_id"),
        F.when(F.col("from_code").isNotNull(), stable_id("taxon_version", F.col("from_code"), F.lit(old_year)))
        .alias("from_version_id"),
        F.when(F.col("to_code").isNotNull(), stable_id("taxon_version", F.col("to_code"), F.lit(new_year)))
        .alias("to_version_id"),
        "from_code", "to_code", "change_type",
        (F.col("change_type") == "rename").alias("inherits_relations"),
    )


def successors(taxa: DataFrame, crosswalk: DataFrame, old_year: int, new_year: int) -> DataFrame:
    """Each older code with the sorted codes and names that continue it in the newer release."""
    codes = release(taxa, new_year).groupBy(F.col("species_code").alias("to_code")).agg(F.min("scientific_name").alias("name"))
    edges = crosswalk.filter((F.col("from_year") == old_year) & (F.col("to_year") == new_year)).select(F.col("from_code").alias("old_code"), "to_code").distinct()
    return edges.join(codes, "to_code").groupBy("old_code").agg(F.array_sort(F.collect_list(F.struct(F.col("to_code").alias("code"), "name"))).alias("successors"))


def upgrade_observation_taxonomy(survey: DataFrame, taxa: DataFrame, crosswalk: DataFrame, old_year: int = 2023, new_year: int = 2024) -> DataFrame:
    """What becomes of each record that is named after an older release: linked, split or dropped, with all its successors.

    A record moves on by itself only if its taxon has exactly one successor; for a split one a
    person must decide. The outcome is found once for each taxon, then joined to the records by name.
    """
    old = species_lookup(taxa, old_year).withColumnRenamed("species_code", "old_code").join(successors(taxa, crosswalk, old_year, new_year), "old_code", "left")
    count = F.coalesce(F.size("successors"), F.lit(0))
    only = F.when(count == 1, F.col("successors")[0])
    old = old.select(F.col("scientific_name").alias("sci_name"), "old_code", F.when(count == 1, "linked").when(count > 1, "split").otherwise("dropped").alias("outcome"),
                     only["code"].alias("new_code"), only["name"].alias("new_name"), F.coalesce("successors.code", F.array().cast("array<string>")).alias("successors"))
    return survey.select("record_id", "sci_name").distinct().join(old, "sci_name").drop("sci_name")


def plain_name(name: Column) -> Column:
    """A scientific name without differences in case and white space."""
    return F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))


def resolve_rejected_names(survey: DataFrame, taxa: DataFrame, crosswalk: DataFrame, old_year: int = 2023, new_year: int = 2024) -> DataFrame:
    """The current species behind each surveyed name that the newer release doesn't list, or the closest listed names.

    A name is a spelling of a listed one, an older name with a single successor, or unknown. Only
    unknown names are measured against the release, whose names (a few thousand) form one array.
    """
    listed = release(taxa, new_year).select("scientific_name", "species_code", plain_name(F.col("scientific_name")).alias("plain"))
    names = (survey.filter(F.col("sci_name").isNotNull()).select("sci_name", "record_id")
             .join(listed.select(F.col("scientific_name").alias("sci_name")).distinct(), "sci_name", "left_anti")
             .groupBy("sci_name").agg(F.count_distinct("record_id").alias("records")).withColumn("plain", plain_name(F.col("sci_name"))))
    spelled = listed.groupBy("plain").agg(F.min(F.struct("species_code", "scientific_name")).alias("spelled"))
    older = release(taxa, old_year).groupBy(plain_name(F.col("scientific_name")).alias("plain")).agg(F.min("species_code").alias("old_code"))
    older = older.join(successors(taxa, crosswalk, old_year, new_year).filter(F.size("successors") == 1), "old_code").select("plain", F.col("successors")[0].alias("successor"))
    found = names.join(spelled, "plain", "left").join(older, "plain", "left").select(
        "sci_name", "records", "plain",
        F.when(F.col("spelled").isNotNull(), "spelling").when(F.col("successor").isNotNull(), "old_name").otherwise("unknown").alias("status"),
        F.coalesce("spelled.species_code", "successor.code").alias("species_code"), F.coalesce("spelled.scientific_name", "successor.name").alias("new_name"))

    workers = int(survey.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few bytes but much work a row, so the partitions aren't merged
    unknown = found.filter(F.col("status") == "unknown").select("sci_name", "plain").repartition(workers, "sci_name")
    pairs = unknown.withColumn("listed", listed.agg(F.collect_set(F.struct("plain", "scientific_name"))).scalar()).select("sci_name", "plain", F.explode("listed").alias("listed"))
    nearest = (pairs.groupBy("sci_name", F.levenshtein("plain", "listed.plain").alias("distance")).agg(F.array_sort(F.collect_set("listed.scientific_name")).alias("suggestions"))
               .groupBy("sci_name").agg(F.min(F.struct("distance", "suggestions")).alias("nearest")))
    return found.join(nearest, "sci_name", "left").select("sci_name", "records", "status", "species_code", "new_name", "nearest.distance", "nearest.suggestions")


def taxon_lineage(crosswalk: DataFrame) -> DataFrame:
    """All (ancestor, descendant) pairs reachable over change edges, with the least depth.

    Breadth-first: each round extends the newest pairs by one edge and keeps
    only pairs not seen before, so a cycle adds nothing and the loop ends when
    a round finds no new pair. Each round's frontier is checkpointed.
    """
    edges = crosswalk.select(
        F.col("from_code").alias("a_code"), F.col("from_year").alias("a_year"),
        F.col("to_code").alias("d_code"), F.col("to_year").alias("d_year")).distinct()
    pair = ["a_code", "a_year", "d_code", "d_year"]
    seen = edges.withColumn("depth", F.lit(1)).checkpoint()
    frontier = seen
    depth = 1
    while True:
        depth += 1
        step = frontier.alias("f").join(
            edges.alias("e"),
            (F.col("f.d_code") == F.col("e.a_code")) & (F.col("f.d_year") == F.col("e.a_year")),
        ).select(F.col("f.a_code"), F.col("f.a_year"), F.col("e.d_code"), F.col("e.d_year")).distinct()
        new = step.join(seen.select(*pair), pair, "left_anti").withColumn("depth", F.lit(depth)).checkpoint()
        if new.isEmpty():
            break
        seen = seen.unionByName(new).checkpoint()
        frontier = new
    return seen.select(
        F.col("a_code").alias("ancestor_code"), F.col("a_year").alias("ancestor_year"),
        F.col("d_code").alias("descendant_code"), F.col("d_year").alias("descendant_year"),
        F.col("depth").cast("int").alias("depth"),
    )
