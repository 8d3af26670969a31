"""Entity resolution for equivalent fields that have different names in different projects.

Definitions are clustered by shared match keys, which avoids pairwise comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldatlas.functions.names import (
    is_turtle,
    short_field_name,
    source_project,
    words,
)
from fieldatlas.operators.graph import components
from fieldatlas.operators.joins import lookup
from fieldatlas.storage import materialize

# Words that carry no meaning in a field name.
_STOP_WORDS = ("a", "an", "of", "the", "value")

# (suffix pattern, replacement) pairs that reduce English singulars and plurals to the same stem.
_STEMMING_RULES = ((r"ies\z", "y"), (r"(?<![su])s\z", ""), (r"(?<=[sxz]|[cs]h)e\z", ""))

_DEFINITION_KEY = ("project_name", "field_name")
_MATCH_KINDS = ("sql", "name", "wording")


def match_equivalent_fields(inventory: DataFrame) -> DataFrame:
    """Return one row per definition that has an equivalent under another name in another project.

    Two definitions are match candidates if they have the same category, type and subject (the last
    word of the defining view's name, singular or plural). Matching is transitive, and candidates
    match if any of their variants satisfy one of three rules:

    - `sql`: the same SQL after normalizing whitespace;
    - `name`: the same words in any order or case, on the same side of a "per", unless the
      definitions with those words have conflicting SQL;
    - `wording`: the same non-blank label and description.

    Each group's most used member is proposed as its canonical definition. `evidence` lists the
    rules by which a member matches that definition. It is `indirect` for a purely transitive match
    and `canonical` for the canonical definition itself.
    """
    variants = materialize(_get_field_variants(inventory), "variants")
    match_keys = materialize(
        _flag_shared_keys(materialize(_build_match_keys(variants), "clues")),
        "marked-clues",
    )
    definitions = variants.groupBy("id", *_DEFINITION_KEY, "subject").agg(
        F.sum("times_used").alias("times_used")
    )
    members = materialize(
        definitions.join(_cluster_definitions(match_keys), "id"), "members"
    )
    canonical_order = F.struct(
        (-F.col("times_used")).alias("rank"), *_DEFINITION_KEY, "id"
    )
    groups = (
        members.groupBy("root")
        .agg(
            F.lower(F.hex(F.min("least"))).alias("group_id"),
            F.min(canonical_order).alias("canonical"),
            F.count("*").alias("group_size"),
            F.count_distinct("project_name").alias("n_projects"),
            (F.min("field_name") != F.max("field_name")).alias("names_differ"),
        )
        .filter((F.col("n_projects") > 1) & F.col("names_differ"))
    )
    matched = materialize(
        lookup(members, groups, ["root"]).drop("root", "least"), "matched"
    )
    return matched.join(
        _collect_match_evidence(matched, match_keys.filter("is_shared")), "id", "left"
    ).select(
        "group_id",
        *_DEFINITION_KEY,
        "subject",
        "times_used",
        F.col("canonical.project_name").alias("canonical_project"),
        F.col("canonical.field_name").alias("canonical_field"),
        F.when(F.col("id") == F.col("canonical.id"), "canonical")
        .otherwise(F.coalesce("agreement", F.lit("indirect")))
        .alias("evidence"),
        "group_size",
        "n_projects",
    )


def _digest(*parts: Column | str) -> Column:
    return F.unhex(F.md5(F.to_json(F.array(*parts))))


def _get_field_variants(inventory: DataFrame) -> DataFrame:
    """Return each field's distinct variants, resolving imports and aliases to their definition."""
    view = F.coalesce(F.nullif("original_view", F.lit("")), "view_name")
    label = F.coalesce(F.nullif("label_short", F.lit("")), "label")

    def normalize(text: Column | str) -> Column:
        return F.nullif(F.array_join(words(text, numbers=True), " "), F.lit(""))

    return (
        inventory.filter(~is_turtle())
        .groupBy(
            F.coalesce(source_project(), "project_name").alias("project_name"),
            F.concat(view, F.lit("."), short_field_name()).alias("field_name"),
            F.try_element_at(words(view), F.lit(-1)).alias("subject"),
            "category",
            "field_type",
            F.md5(
                F.nullif(F.trim(F.regexp_replace("sql", r"\s+", " ")), F.lit(""))
            ).alias("sql"),
            F.md5(
                F.concat(normalize(label), F.lit("|"), normalize("description"))
            ).alias("wording"),
        )
        .agg(F.sum("times_used").alias("times_used"))
        .filter(F.isnotnull("subject"))
        .withColumns({"id": _digest(*_DEFINITION_KEY), "name": _normalized_name()})
    )


def _normalized_name() -> Column:
    def normalize_tokens(part: Column) -> Column:
        tokens = F.array_except(F.split(part, " "), F.lit(list(_STOP_WORDS)))
        return F.array_join(F.sort_array(tokens), " ")

    spaced_name = F.regexp_replace(short_field_name(), r"(?<=\p{Ll})(?=\p{Lu})", " ")
    ratio_parts = F.split(F.array_join(words(spaced_name, numbers=True), " "), " per ")
    return F.nullif(
        F.array_join(F.transform(ratio_parts, normalize_tokens), "/"), F.lit("")
    )


def _build_match_keys(variants: DataFrame) -> DataFrame:
    """Return one row per definition `id` and match `key`, with the key's `kind`."""
    stem = F.col("subject")
    for suffix_pattern, replacement in _STEMMING_RULES:
        stem = F.regexp_replace(stem, suffix_pattern, replacement)
    match_values = F.explode(
        F.map_from_arrays(F.lit(list(_MATCH_KINDS)), F.array(*_MATCH_KINDS))
    )
    match_keys = (
        variants.select("*", match_values.alias("kind", "text"))
        .filter(F.isnotnull("text"))
        .withColumn("key", _digest("kind", "category", "field_type", stem, "text"))
    )

    # A name key is ambiguous unless all of its definitions that have SQL share one SQL text.
    name_keys = match_keys.filter((F.col("kind") == "name") & F.isnotnull("sql"))
    n_definitions = F.count_distinct("id").alias("n")
    sql_counts = name_keys.groupBy("key", "sql").agg(n_definitions).select("key", "n")
    ambiguous_keys = (
        name_keys.groupBy("key")
        .agg(n_definitions)
        .join(sql_counts, ["key", "n"], "left_anti")
    )
    return lookup(
        match_keys.select("id", "kind", "key").distinct(),
        ambiguous_keys,
        ["key"],
        "left_anti",
    )


def _flag_shared_keys(match_keys: DataFrame) -> DataFrame:
    """Add `is_shared`, which is true if another definition has the same key."""
    shared_keys = match_keys.groupBy("key").count().filter(F.col("count") > 1)
    with_counts = lookup(match_keys, shared_keys, ["key"], "left")
    return with_counts.withColumn("is_shared", F.isnotnull("count")).drop("count")


def _cluster_definitions(match_keys: DataFrame) -> DataFrame:
    """Return each `id` that shares a key, with its cluster `root` and its smallest hash, `least`.

    Connected components run on the shared keys only, each linked to the smallest shared key of its
    definitions. Definitions with identical keys therefore cost no more than a single definition.
    """
    anchors = match_keys.groupBy("id").agg(
        F.min(F.when(F.col("is_shared"), F.col("key"))).alias("anchor"),
        F.least("id", F.min("key")).alias("least"),
    )
    anchors = materialize(anchors.filter(F.isnotnull("anchor")), "anchors")
    edges = lookup(match_keys.filter("is_shared"), anchors, ["id"]).select(
        "key", "anchor"
    )
    roots = components(edges.toDF("source", "target")).toDF("anchor", "root")
    with_roots = lookup(anchors, roots, ["anchor"], "left")
    return with_roots.select("id", "least", F.coalesce("root", "anchor").alias("root"))


def _collect_match_evidence(matched: DataFrame, match_keys: DataFrame) -> DataFrame:
    """Return the kinds of match key that each member shares with its canonical definition."""
    member_keys = matched.select(
        "id", F.col("canonical.id").alias("canonical_id")
    ).join(match_keys, "id")
    canonical_keys = match_keys.select(F.col("id").alias("canonical_id"), "key")
    kinds = F.array_intersect(F.lit(list(_MATCH_KINDS)), F.collect_set("kind"))
    shared_keys = lookup(
        member_keys, canonical_keys, ["canonical_id", "key"], "left_semi"
    )
    return shared_keys.groupBy("id").agg(
        F.array_join(kinds, " and ").alias("agreement")
    )
