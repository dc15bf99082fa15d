"""PII pseudonymization with keyed surrogates, implemented with DataFrame operations only.

Each entity maps to one surrogate across the corpus, regardless of formatting, so its mentions stay consistent.
Collision checks ensure that distinct entities get distinct surrogates and that no surrogate equals a real value in the
corpus. Given names are exempt from the last rule: they are swapped within a list of the same script and gender.
"""

import hashlib
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lienbook.llm import entities
from lienbook.llm.columns import row_as_struct
from lienbook.operators.skew import broadcast_if_small
from lienbook.session import union_by_name
from lienbook.storage.scratch import materialize_to_scratch

# After this many collisions, a format's value space is considered saturated and each retry appends one more digit.
ATTEMPTS_IN_FORMAT = 8


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` and add ``surrogates``, the ``kind`` and ``text`` of each replacement in text order.

    The kinds are email, phone, ip, card, iban, ssn, secret, given_name and surname. The output is deterministic for a
    given key and corpus. Anyone with the key, or with query plans containing its digests, can verify guesses of the
    original values.

    Texts without PII, including null and empty ones, are returned unchanged with an empty array. Duplicate rows are
    preserved. No other column is inspected, and an existing ``surrogates`` column is overwritten.
    """
    if not key:
        raise ValueError("surrogates need a key")
    docs = docs.drop("surrogates")
    text = F.col("row.text")
    pattern = entities.mention_pattern(F.col("names"))
    annotated_docs = (
        docs.select(
            row_as_struct(docs).alias("row"),
            F.monotonically_increasing_id().alias("tag"),
        )
        .withColumn("names", entities.extract_person_names(text))
        .withColumn("mentions", F.regexp_extract_all(text, pattern, 0))
        .withColumn("is_clean", F.col("mentions").isNull() | (F.size("mentions") == 0))
    )
    annotated_docs = materialize_to_scratch(annotated_docs, "mentions")
    pii_docs = annotated_docs.where("NOT is_clean")

    kind, mention = F.col("kind"), F.col("mention")
    mentions = (
        pii_docs.select("tag", F.posexplode("mentions").alias("place", "mention"))
        .withColumn("kind", entities.classify_mention(mention))
        .withColumn("value", entities.normalize_mention(kind, mention))
    )
    surrogate_lookup = assign_surrogates(mentions.select("kind", "value"), key)
    replacement = F.struct(
        "place",
        "kind",
        entities.format_surrogate(kind, mention, F.col("surrogate")).alias("text"),
    )
    replacements = (
        mentions.join(broadcast_if_small(surrogate_lookup), ["kind", "value"])
        .groupBy("tag")
        .agg(F.sort_array(F.collect_list(replacement)).alias("new"))
    )

    segments = F.zip_with(
        F.split(text, pattern, -1),
        F.col("new.text"),
        lambda part, repl: F.concat_ws("", part, repl),
    )
    rewritten_docs = pii_docs.join(replacements, "tag").select(
        F.col("row").withField("text", F.array_join(segments, "")).alias("row"),
        F.transform("new", lambda x: x.dropFields("place")).alias("surrogates"),
    )
    clean_docs = annotated_docs.where("is_clean").select(
        "row", F.array().alias("surrogates")
    )
    return rewritten_docs.union(clean_docs).select("row.*", "surrogates")


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """Assign one ``surrogate`` to each distinct (``kind``, ``value``) pair.

    Each entity's candidate is derived from the key. The entity retries with a new candidate if the current one equals
    a real value, is already assigned, or was also generated for a smaller value.
    """
    originals = materialize_to_scratch(values.distinct(), "entities")
    is_given_name = F.col("kind") == "given_name"
    assigned = [
        originals.where(is_given_name).withColumn(
            "surrogate", entities.surrogate_given_name(F.col("value"), key)
        )
    ]
    pending = originals.where(~is_given_name)
    for attempt in count():
        if pending.isEmpty():
            break
        reserved = union_by_name(
            [originals.withColumn("surrogate", F.col("value")), *assigned]
        ).select("kind", "surrogate")
        candidates = materialize_to_scratch(
            _generate_candidates(pending, key, attempt), "candidates"
        )
        available = candidates.join(reserved, ["kind", "surrogate"], "left_anti")
        assigned.append(
            materialize_to_scratch(
                available.groupBy("kind", "surrogate").agg(
                    F.min("value").alias("value")
                ),
                "surrogates",
            )
        )
        pending = candidates.select("kind", "value").join(
            assigned[-1], ["kind", "value"], "left_anti"
        )
    return union_by_name(assigned)


def _generate_candidates(pending: DataFrame, key: str, attempt: int) -> DataFrame:
    # HMAC-style construction: two nested hashes with two derived keys.
    inner, outer = (
        hashlib.sha256(f"{purpose} {key}".encode()).hexdigest()
        for purpose in ("inner", "outer")
    )
    message = F.concat_ws(" ", F.lit(f"{inner} {attempt}"), "kind", "value")
    seed = F.sha2(F.concat(F.lit(outer), F.sha2(message, 256)), 256)
    suffix = F.translate(
        F.col("seed").substr(1, max(attempt + 1 - ATTEMPTS_IN_FORMAT, 0)),
        "abcdef",
        "012345",
    )
    surrogate = F.concat(
        entities.generate_surrogate(F.col("kind"), F.col("value"), F.col("seed")),
        suffix,
    )
    return pending.withColumn("seed", seed).select(
        "kind", "value", surrogate.alias("surrogate")
    )
