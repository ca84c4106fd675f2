"""Pseudonymisation of personal data (PII) with realistic surrogate values, using built-in Spark functions.

Regexes detect email addresses, phone, card, account and social security numbers, IP addresses and names. Each entity
maps to one surrogate across the corpus, however it is formatted, so references stay consistent. A surrogate preserves
the entity's format, script and gender, and is derived from a keyed hash, so reproducing it requires the secret.
Collision checks ensure that no two entities share a surrogate and that no surrogate is a real value from the corpus.
Listed given names are exempt from the latter rule: they are permuted within their list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.entities import (
    EMAIL,
    NAME,
    NUMBER_PATTERN,
    dispatch_by_entity_type,
    detect_entity_type,
)
from riskframe.llm.expressions import let
from riskframe.llm.personal_names import (
    GIVEN_NAMES,
    GivenNames,
    build_given_name_mapping,
    extract_name_words,
    build_name_pattern,
)
from riskframe.llm.scratch import ScratchDirectory
from riskframe.llm.skew import join_skewed_groups
from riskframe.operators.joins import broadcast_if_small
from riskframe.operators.reshape import create_metadata_df, union_all
from riskframe.sources.storage import materialize

COUNT_COLUMN = "n_replaced"

# After this many collisions, an entity's format constraints are relaxed by one level.
_ATTEMPTS_PER_FORMAT = 4
_MAX_ATTEMPTS = 40


def replace_personal_data(
    docs: DataFrame,
    secret: str,
    text_col: str = "text",
    given_names: GivenNames = GIVEN_NAMES,
) -> DataFrame:
    """Replace PII in `text_col` and add the mention count as `n_replaced`, overwriting any column of that name.

    Texts are scanned in full. Those without PII, including null and empty ones, pass through unchanged and are not
    shuffled. No id column is required; all rows, including duplicates, and all other columns are preserved.
    `given_names` lists names by (script, gender). The secret appears in the query plan, so protect Spark's event logs.
    """
    if not secret:
        raise ValueError("Surrogates need a secret")
    packed_df = docs.select(F.struct("*").alias("row"))
    original = F.col("row")[text_col]
    names = extract_name_words(original, given_names)
    has_email = original.contains("@") & original.rlike(EMAIL.pattern)
    has_number = original.rlike(r"\d") & original.rlike(NUMBER_PATTERN)
    has_pii = F.coalesce(has_email | has_number | (F.size(names) > 0), F.lit(False))

    pattern = F.concat_ws(
        "|",
        F.lit(EMAIL.pattern),
        F.lit(NUMBER_PATTERN),
        build_name_pattern(F.col("names")),
    )
    pii_df = packed_df.filter(has_pii).withColumns(
        {"names": names, "number": F.monotonically_increasing_id()}
    )
    pii_df = materialize(
        pii_df.withColumn("mentions", F.regexp_extract_all(original, pattern, 0))
    )
    with ScratchDirectory(docs.sparkSession) as scratch:
        mentions = scratch.store(
            pii_df.select("number", F.posexplode("mentions").alias("place", "mention"))
        )
        replacements = broadcast_if_small(
            _build_replacements(mentions, secret, given_names, scratch)
        )

    segments = F.zip_with(
        F.split(original, pattern),
        "replacements",
        lambda gap, replacement: F.concat_ws("", gap, replacement),
    )
    joined_df = pii_df.join(replacements, "number", "left")
    return _select_output(
        packed_df.filter(~has_pii), text_col, original, F.lit(0)
    ).union(
        _select_output(
            joined_df,
            text_col,
            F.coalesce(F.array_join(segments, ""), original),
            F.size("mentions"),
        )
    )


def _select_output(
    df: DataFrame, text_col: str, new_text: Column, count: Column
) -> DataFrame:
    names = [
        name for name in df.schema["row"].dataType.names if name.lower() != COUNT_COLUMN
    ]
    columns = (
        (new_text if name == text_col else F.col("row")[name]).alias(name)
        for name in names
    )
    return df.select(*columns, count.cast("long").alias(COUNT_COLUMN))


def _build_replacements(
    mentions: DataFrame, secret: str, given_names: GivenNames, scratch: ScratchDirectory
) -> DataFrame:
    """Return the ordered replacements for each document `number`. Each distinct mention is processed once."""
    mention, kind = F.col("mention"), F.col("kind")
    mention_counts = (
        mentions.groupBy("mention")
        .agg(F.count("*").alias("members"))
        .withColumn("kind", detect_entity_type(mention))
    )
    distinct_mentions = scratch.store(
        mention_counts.withColumn(
            "identity", dispatch_by_entity_type(kind, lambda k: k.identity(mention))
        )
    )
    surrogates = assign_surrogates(
        distinct_mentions.select("kind", "identity").distinct(),
        secret,
        given_names,
        scratch,
    )
    formatted = dispatch_by_entity_type(
        kind, lambda k: k.write(mention, F.col("surrogate"))
    ).alias("written")
    lookup_df = scratch.store(
        distinct_mentions.join(surrogates, ["kind", "identity"]).select(
            "mention", "members", formatted
        )
    )
    return (
        join_skewed_groups(
            mentions, lookup_df, "mention", spread_by=F.struct("number", "place")
        )
        .groupBy("number")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "written")))["written"].alias(
                "replacements"
            )
        )
    )


def assign_surrogates(
    entities: DataFrame, secret: str, given_names: GivenNames, scratch: ScratchDirectory
) -> DataFrame:
    """Add a `surrogate` to distinct (`kind`, `identity`) rows. Surrogates are unique within a kind.

    Each attempt generates a candidate for every pending entity. A candidate is rejected if it is a real value or
    already assigned. If entities collide on an available value, the smallest identity gets it. The rest are retried.
    """
    name_mappings = [
        (NAME.name, *pair)
        for pair in build_given_name_mapping(given_names, secret).items()
    ]
    assigned = [
        create_metadata_df(
            entities.sparkSession,
            name_mappings,
            "kind string, identity string, surrogate string",
        )
    ]
    pending = scratch.store(
        entities.join(F.broadcast(assigned[0]), ["kind", "identity"], "left_anti")
    )
    real_values = pending.select("kind", F.col("identity").alias("surrogate"))
    for attempt in range(_MAX_ATTEMPTS):
        candidates = pending.withColumn(
            "surrogate", _generate_surrogate(secret, attempt)
        )
        reserved = union_all([real_values, *assigned]).drop("identity")
        by_surrogate = union_all([candidates, reserved]).groupBy("kind", "surrogate")
        resolved = by_surrogate.agg(
            F.min("identity").alias("identity"),
            F.every(F.col("identity").isNotNull()).alias("free"),
        )
        assigned.append(
            scratch.store(
                resolved.filter("free").select("kind", "identity", "surrogate")
            )
        )
        pending = scratch.store(
            pending.join(assigned[-1], ["kind", "identity"], "left_anti")
        )
        if pending.isEmpty():
            return union_all(assigned)
    raise RuntimeError(
        f"No free surrogate is left for some entities of kind {pending.first().kind}"
    )


def _generate_surrogate(secret: str, attempt: int) -> Column:
    def keyed_hash(message: Column) -> Column:
        return F.sha2(F.concat_ws("\n", F.lit(secret), message), 256)

    kind = F.col("kind")
    identity = F.col("identity")
    relaxation = F.lit(attempt // _ATTEMPTS_PER_FORMAT)
    seed = keyed_hash(keyed_hash(F.concat_ws("\n", kind, F.lit(attempt), identity)))
    return let(
        seed,
        lambda seed: dispatch_by_entity_type(
            kind, lambda k: k.draft(identity, seed, relaxation)
        ),
    )
