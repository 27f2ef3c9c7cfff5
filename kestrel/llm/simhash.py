"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints at most d bits apart share a variant that differs from each of them in at
most d / 2 bits. So every fingerprint stands for all its variants within half the radius,
and fingerprints meet on equal variants. The variants are not shuffled one by one: a
fingerprint goes to each bucket of leading bits that one of its variants falls in, and the
bucket's task writes out just the variants that belong there.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.hashing import mix
from kestrel.session import shared_dir

VARIANTS_PER_TASK = 4_000_000
MAX_PREFIX_BITS = 16


def simhash(text: str | None, shingle: int, seed: int = 42) -> int:
    """Majority bits of the XXH64 of every run of ``shingle`` words, in lower case (A-Z only).

    Fewer words make one run; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    last = ends[min(shingle, len(words)) - 1:] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts.tolist(), last.tolist())],
                      dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def flips(bits: int, most: int) -> np.ndarray:
    """All masks over the lowest ``bits`` bits with at most ``most`` bits set."""
    return np.array([sum(1 << i for i in chosen) for n in range(most + 1)
                     for chosen in itertools.combinations(range(bits), n)], dtype=np.uint64)


def bucket_links(prints: np.ndarray, prefix: int, prefix_bits: int, half: int, part: int,
                 parts: int) -> np.ndarray:
    """Pairs of fingerprints that share a variant with the given leading bits.

    All fingerprints of one variant lie within the radius of each other, so each is linked to
    the smallest of them, which joins the same groups as all pairs would.
    """
    low = np.uint64(64 - prefix_bits)
    prints = np.sort(prints)
    away = np.bitwise_count((prints >> low) ^ np.uint64(prefix)) if prefix_bits else np.zeros(len(prints))
    rest = prints & np.uint64((1 << int(low)) - 1)
    variants, owners = [], []
    for used in range(half + 1):
        here = np.flatnonzero(away == used)
        masks = flips(int(low), half - used)
        for block in np.array_split(here, len(here) * len(masks) // VARIANTS_PER_TASK + 1):
            found = (rest[block, None] ^ masks[None, :]).ravel()
            whose = np.repeat(block.astype(np.int32), len(masks))
            if parts > 1:
                mine = mix(found) % np.uint64(parts) == part
                found, whose = found[mine], whose[mine]
            variants.append(found)
            owners.append(whose)
    variants, owners = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(variants)
    variants, owners = variants[order], owners[order]
    new = np.append(True, variants[1:] != variants[:-1])[:len(variants)]
    shared = ~new | np.append(~new[1:], False)
    owners, new = owners[shared], new[shared]
    if not len(owners):
        return np.zeros((0, 2), dtype=np.uint64)
    heads = np.minimum.reduceat(owners, np.flatnonzero(new))[np.cumsum(new) - 1]
    pairs = np.unique(heads.astype(np.int64) * len(prints) + owners)
    a, b = prints[pairs // len(prints)], prints[pairs % len(prints)]
    close = (a != b) & (np.bitwise_count(a ^ b) <= 2 * half)
    return np.column_stack([a[close], b[close]])


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``max_bits`` bits.

    ``max_bits`` is even. The number of leading bits follows the number of fingerprints; a
    bucket that still holds too many is dealt to several tasks by a hash of the variants.
    """
    half = max_bits // 2
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    count = prints.count()
    total = count * len(flips(64, half))
    prefix_bits = min(MAX_PREFIX_BITS, max(0, (total // VARIANTS_PER_TASK).bit_length()))
    near = F.array(*[F.lit(int(m)) for m in flips(prefix_bits, half)])
    own = F.shiftrightunsigned("fingerprint", 64 - prefix_bits) if prefix_bits else F.lit(0).cast("long")
    # One row per bucket at most: there are no more than 2 ** MAX_PREFIX_BITS of them.
    crowded = (prints.groupBy(own.alias("own")).count()
               .select("own", F.ceil(F.col("count") * len(flips(64 - prefix_bits, half))
                                     / VARIANTS_PER_TASK / 2).cast("int").alias("parts")).where("parts > 1"))
    routed = (prints.select("fingerprint", F.explode(F.transform(near, lambda m: m.bitwiseXOR(own))).alias("own"))
              .join(F.broadcast(crowded), "own", "left")
              .withColumn("parts", F.coalesce("parts", F.lit(1)))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        pairs = bucket_links(group["fingerprint"].to_numpy(np.int64).view(np.uint64), int(group["own"].iloc[0]),
                             prefix_bits, half, int(group["part"].iloc[0]), int(group["parts"].iloc[0]))
        return pd.DataFrame(pairs.view(np.int64), columns=["a", "b"])

    return routed.groupBy("own", "part").applyInPandas(link, "a long, b long").distinct()


def fingerprint_column(text: str | Column, shingle: int) -> Column:
    """The SimHash of each text as a signed 64-bit number."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(x, shingle) for x in texts], dtype=np.uint64).view(np.int64))

    return prints(text)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    Documents link where their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that links lead to, its own included. Null, empty
    and blank texts share fingerprint 0. Repeated rows stay and get the same component; an id
    that is null never names a component.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    found = docs.select(F.col(id_col).alias("doc_id"),
                        fingerprint_column(text_col, shingle).alias("fingerprint")).checkpoint()
    first = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected_components(fingerprint_links(first.select("fingerprint"), max_bits))
    rooted = (first.join(roots, first["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("fingerprint", "component_id")
    return (found.join(named, "fingerprint")
            .select(F.col("doc_id").alias(id_col), "fingerprint", "component_id"))
