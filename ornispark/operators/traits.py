"""Species traits: matching the wide trait sheet to a taxonomy release and
reshaping it into scalar traits, validated link tables and conservation statuses.

The trait sheet is wide (one-hot columns named prefix + value); its column
families are found from the schema, then melted with one `unpivot`. All
tables here are per-species dimensions of fixed size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ornispark.schema import (
    CONSERVATION_CODES,
    CONSERVATION_LOOKUP,
    CONSERVATION_SCHEMES,
    TRAIT_DOMAINS,
    TRAIT_FAMILIES,
    TRAIT_LIST_COLUMNS,
)
from ornispark.operators.taxonomy import CURRENT_RELEASE, release


def matched_traits(traits: DataFrame, taxa: DataFrame, year: int = CURRENT_RELEASE) -> DataFrame:
    """Distinct trait rows matching a release by code and category plus at least one name.

    The Hebrew name or the scientific name must agree (exact; null equals nothing).
    The match carries the taxonomy's scientific name as `taxon_scientific_name`.
    """
    t = traits.distinct()
    x = release(taxa, year).select(
        F.col("species_code").alias("x_code"), F.col("category").alias("x_category"),
        F.col("heb_name").alias("x_heb"), F.col("scientific_name").alias("taxon_scientific_name"))
    cond = ((t["species_code"] == x["x_code"]) & (t["category"] == x["x_category"])
            & ((t["heb_name"] == x["x_heb"]) | (t["sci_name"] == x["taxon_scientific_name"])))
    return t.join(x, cond, "inner").drop("x_code", "x_category", "x_heb").dropDuplicates(["species_code"])


def match_traits(traits: DataFrame, taxa: DataFrame, year: int = CURRENT_RELEASE) -> DataFrame:
    """Per distinct trait-sheet code: whether it matched."""
    codes = traits.select("species_code").distinct()
    hit = matched_traits(traits, taxa, year).select("species_code").withColumn("hit", F.lit(True))
    return codes.join(hit, "species_code", "left").select(
        "species_code", F.coalesce(F.col("hit"), F.lit(False)).alias("matched"))


def rejected_traits(traits: DataFrame, taxa: DataFrame, year: int = CURRENT_RELEASE) -> DataFrame:
    """Trait rows that did not match, kept for review."""
    return traits.distinct().join(matched_traits(traits, taxa, year).select("species_code"), "species_code",
                                  "left_anti")


def unmatched_traits(traits: DataFrame, taxa: DataFrame, year: int = CURRENT_RELEASE) -> DataFrame:
    """Trait rows (repeats kept) whose code is not in the release."""
    codes = release(taxa, year).select("species_code").distinct()
    return traits.join(codes, "species_code", "left_anti").select("species_code", "sci_name")


def subset_taxonomy(taxa: DataFrame, traits: DataFrame, year: int = CURRENT_RELEASE) -> DataFrame:
    """Release rows whose code appears in the trait sheet."""
    return (release(taxa, year).join(traits.select("species_code").distinct(), "species_code", "left_semi")
            .select("species_code", "scientific_name", "category", "release_year"))


def scalar_traits(matched: DataFrame) -> DataFrame:
    """Invasiveness, synanthrope, breeding in the country, mass and reference per species."""
    alien, native = F.col("alien_invasive"), F.col("native_invasive")
    return matched.select(
        "species_code",
        F.when(alien == 1, F.lit("alien")).when((alien == 0) & (native == 1), F.lit("native"))
        .alias("invasiveness"),
        F.when(F.col("synanthrope") == 1, True).when(F.col("synanthrope") == 0, False).alias("synanthrope"),
        F.when(F.col("breeding_il") == 1, True).when(F.col("breeding_il") == 0, False).alias("breeding_il"),
        "mass_g", "reference",
    )


def presence_tokens(matched: DataFrame) -> DataFrame:
    """Presence statuses of each species: the comma list lower-cased, split, trimmed, de-duplicated."""
    return (matched.select("species_code", F.explode(F.split(F.lower(F.col("presence_il")), ",")).alias("tok"))
            .select("species_code", F.trim(F.col("tok")).alias("value"))
            .filter(F.col("value") != "")
            .distinct())


def in_domain(table: Column, value: Column) -> Column:
    """Whether a value belongs to its link table's value list (case-sensitive)."""
    return reduce(lambda a, b: a | b,
                  [(table == F.lit(t)) & value.isin(*vals) for t, vals in TRAIT_DOMAINS.items()])


def explode_presence(matched: DataFrame) -> DataFrame:
    tokens = presence_tokens(matched)
    return tokens.filter(in_domain(F.lit("presence_il"), F.col("value"))).select(
        "species_code", F.col("value").alias("presence_il"))


def one_hot_columns(df: DataFrame) -> list[tuple[str, str, str]]:
    """(column, link table, raw label) of each one-hot trait column, found by prefix in the schema."""
    out = []
    for name in df.columns:
        for prefix, table in TRAIT_FAMILIES:
            if name.startswith(prefix):
                out.append((name, table, name[len(prefix):]))
                break
    return out


def _family_of(col: Column) -> tuple[Column, Column]:
    table = None
    raw = None
    for prefix, name in TRAIT_FAMILIES:
        cond = col.startswith(prefix)
        table = F.when(cond, F.lit(name)) if table is None else table.when(cond, F.lit(name))
        cut = F.substring(col, len(prefix) + 1, 1 << 16)
        raw = F.when(cond, cut) if raw is None else raw.when(cond, cut)
    return table, raw


def unpivot_traits(matched: DataFrame) -> DataFrame:
    """One row per species and one-hot column set to 1: the link table and the raw label."""
    cols = [c for c, _, _ in one_hot_columns(matched)]
    long = matched.select("species_code", *[F.col(c).cast("int").alias(c) for c in cols]).unpivot(
        ["species_code"], cols, "column_name", "flag")
    table, raw = _family_of(F.col("column_name"))
    return long.filter(F.col("flag") == 1).select("species_code", table.alias("trait_table"),
                                                   raw.alias("raw_label"))


def clean_label(raw: Column) -> Column:
    """Underscores and dots as spaces, trimmed and lower-cased."""
    return F.lower(F.trim(F.translate(raw, "_.", "  ")))


def map_labels(df: DataFrame, label_map: DataFrame, raw_col: str = "raw_label", out_col: str = "label") -> DataFrame:
    """Cleans raw labels and maps them through the label table; unmapped labels stay as cleaned."""
    cleaned = df.withColumn("_clean", clean_label(F.col(raw_col)))
    lm = label_map.select(F.col("input").alias("_in"), F.col("mapped").alias("_mapped"))
    return (cleaned.join(lm, cleaned["_clean"] == lm["_in"], "left")
            .withColumn(out_col, F.coalesce(F.col("_mapped"), F.col("_clean")))
            .drop("_clean", "_in", "_mapped"))


def normalize_labels(traits: DataFrame, label_map: DataFrame) -> DataFrame:
    """Every one-hot column of the sheet with its link table and schema label.

    The column list comes from the sheet's schema (its width, not its rows).
    """
    spark = traits.sparkSession
    cols = spark.createDataFrame(one_hot_columns(traits), "column_name string, trait_table string, raw_label string")
    return map_labels(cols, label_map).select("column_name", "trait_table", "label")


def trait_labels(matched: DataFrame, label_map: DataFrame) -> DataFrame:
    """All (species, link table, label) occurrences: mapped one-hot labels and presence tokens."""
    onehot = map_labels(unpivot_traits(matched), label_map).select("species_code", "trait_table", "label")
    presence = presence_tokens(matched).select("species_code", F.lit("presence_il").alias("trait_table"),
                                               F.col("value").alias("label"))
    return onehot.unionByName(presence)


def trait_links(matched: DataFrame, label_map: DataFrame) -> DataFrame:
    """Valid trait links: one row per (species, link table, value) in the table's value list."""
    labels = trait_labels(matched, label_map)
    return (labels.filter(in_domain(F.col("trait_table"), F.col("label")))
            .select("species_code", "trait_table", F.col("label").alias("value")).distinct())


def reject_unknown_values(matched: DataFrame, label_map: DataFrame) -> DataFrame:
    """Labels outside their value list, with how many species have each."""
    labels = trait_labels(matched, label_map)
    return (labels.filter(~in_domain(F.col("trait_table"), F.col("label")))
            .groupBy("trait_table", "label").agg(F.countDistinct("species_code").alias("species_count")))


def load_summary(scalars: DataFrame, statuses: DataFrame, links: DataFrame, matched: DataFrame, label_map: DataFrame) -> DataFrame:
    """(table_name, row_count, unknown_values) of every trait table, also of empty ones.

    `unknown_values` counts the refused (species, label) pairs of the link tables; the other two refuse none.
    """
    unknown = trait_labels(matched, label_map).filter(~in_domain(F.col("trait_table"), F.col("label"))).distinct()
    rows = (links.select("trait_table", F.lit(1).alias("kept"), F.lit(0).alias("refused"))
            .unionByName(unknown.select("trait_table", F.lit(0).alias("kept"), F.lit(1).alias("refused")))
            .unionByName(scalars.select(F.lit("species_traits").alias("trait_table"), F.lit(1).alias("kept"), F.lit(0).alias("refused")))
            .unionByName(statuses.select(F.lit("taxon_conservation_status").alias("trait_table"), F.lit(1).alias("kept"), F.lit(0).alias("refused"))))
    counted = rows.groupBy("trait_table").agg(F.sum("kept").alias("kept"), F.sum("refused").alias("refused"))
    names = ["species_traits", "taxon_conservation_status", *TRAIT_DOMAINS]
    every = links.sparkSession.createDataFrame([(name, name in TRAIT_DOMAINS) for name in names], "table_name string, is_link boolean")
    return every.join(counted, every["table_name"] == counted["trait_table"], "left").select(
        "table_name", F.coalesce("kept", F.lit(0)).cast("bigint").alias("row_count"),
        F.when(F.col("is_link"), F.coalesce("refused", F.lit(0))).cast("bigint").alias("unknown_values"))


def unpivot_conservation(matched: DataFrame) -> DataFrame:
    """(species, scheme, code) rows for the valid status codes of each scheme."""
    stack = ", ".join(f"'{scheme}', `{col}`" for scheme, col in CONSERVATION_SCHEMES)
    return (matched.selectExpr("species_code",
                               f"stack({len(CONSERVATION_SCHEMES)}, {stack}) as (conservation_scheme, conservation_code)")
            .filter(F.col("conservation_code").isin(*CONSERVATION_CODES)))


def attach_interaction(matched: DataFrame, interaction: DataFrame) -> DataFrame:
    """Whether each matched species interacts with the sampled habitats, and the sheet's comments."""
    rows = interaction.select(F.col("sci_name").alias("i_name"), "final_flag", "comments")
    agg = rows.groupBy("i_name").agg(
        F.max(F.col("final_flag") == 1).alias("any_flag"),
        F.array_sort(F.collect_set("comments")).alias("notes"))
    joined = matched.select("species_code", "taxon_scientific_name").join(
        agg, F.col("taxon_scientific_name") == F.col("i_name"), "left")
    return joined.select(
        "species_code",
        F.coalesce(F.col("any_flag"), F.lit(False)).alias("associated_with_sampled_habitats"),
        F.when(F.size(F.col("notes")) > 0, F.array_join(F.col("notes"), " | ")).alias("comment"),
    )


def _lookup_map(pairs: list[tuple[str, str]]) -> Column:
    return F.create_map(*[F.lit(v) for kv in pairs for v in kv])


def taxon_trait_view(taxa: DataFrame, traits: DataFrame, label_map: DataFrame,
                     year: int = CURRENT_RELEASE) -> DataFrame:
    """One wide row per current taxon with traits.

    Each link table is aggregated to one sorted list per species before the
    join, so the nine multivalued attributes never multiply each other.
    """
    matched = matched_traits(traits, taxa, year)
    links = trait_links(matched, label_map)
    lists = links.groupBy("species_code").agg(*[
        F.array_sort(F.collect_set(F.when(F.col("trait_table") == t, F.col("value")))).alias(c)
        for t, c in TRAIT_LIST_COLUMNS
    ]).select(F.col("species_code").alias("l_code"), *[
        F.when(F.size(F.col(c)) > 0, F.array_join(F.col(c), ", ")).alias(f"l_{c}") for _, c in TRAIT_LIST_COLUMNS
    ])
    desc = _lookup_map(CONSERVATION_LOOKUP)
    world = F.when(F.col("conservation_code_world").isin(*CONSERVATION_CODES), F.col("conservation_code_world"))
    il2018 = F.when(F.col("conservation_code_il2018").isin(*CONSERVATION_CODES), F.col("conservation_code_il2018"))
    names = release(taxa, year).select(
        F.col("species_code").alias("n_code"), "scientific_name", "primary_com_name",
        F.col("heb_name").alias("taxon_heb_name"), "report_as")
    base = (matched.join(names, matched["species_code"] == names["n_code"])
            .join(lists, F.col("species_code") == F.col("l_code"), "left"))
    alien, native = F.col("alien_invasive"), F.col("native_invasive")
    return base.select(
        "species_code", "scientific_name", "primary_com_name", F.col("taxon_heb_name").alias("heb_name"),
        "report_as",
        F.when(alien == 1, F.lit("alien")).when((alien == 0) & (native == 1), F.lit("native")).alias("invasiveness"),
        F.when(F.col("synanthrope") == 1, True).when(F.col("synanthrope") == 0, False).alias("synanthrope"),
        F.when(F.col("breeding_il") == 1, True).when(F.col("breeding_il") == 0, False).alias("breeding_il"),
        "mass_g",
        *[F.col(f"l_{c}").alias(c) for _, c in TRAIT_LIST_COLUMNS],
        world.alias("global_code"), F.try_element_at(desc, world).alias("global_description"),
        il2018.alias("il2018_code"), F.try_element_at(desc, il2018).alias("il2018_description"),
    )


def species_relations(matched: DataFrame, label_map: DataFrame) -> DataFrame:
    """All per-species relations as (species_code, relation, value): trait links and conservation statuses."""
    links = trait_links(matched, label_map).select("species_code", F.col("trait_table").alias("relation"), "value")
    statuses = unpivot_conservation(matched).select(
        "species_code", F.concat(F.lit("conservation_status:"), F.col("conservation_scheme")).alias("relation"),
        F.col("conservation_code").alias("value"))
    return links.unionByName(statuses)


def inherit_relations(taxa: DataFrame, changes: DataFrame, traits: DataFrame, label_map: DataFrame,
                      old_year: int, new_year: int) -> DataFrame:
    """Relations an old taxon version passes to its successor along inheriting change edges.

    `changes` holds (from_code, to_code, inherits_relations). Traits and
    statuses of the old version come from the trait sheet matched to the old
    release; a relation is copied only where the successor lacks that
    relation value already.
    """
    edges = changes.filter(F.col("inherits_relations")).select("from_code", "to_code").distinct()
    old = species_relations(matched_traits(traits, taxa, old_year), label_map)
    new = species_relations(matched_traits(traits, taxa, new_year), label_map)
    moved = old.join(edges, old["species_code"] == edges["from_code"]).select(
        F.col("to_code").alias("species_code"), F.col("from_code").alias("inherited_from"), "relation", "value")
    return moved.join(new, ["species_code", "relation", "value"], "left_anti")
