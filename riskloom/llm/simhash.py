"""Near-duplicate groups by SimHash.

Method: each 64-bit fingerprint is embedded as the bit counts of its 21
segments of three bits (the last one has four).  The Manhattan distance of two embeddings never exceeds the
Hamming distance of the fingerprints, so a grid range join on the embeddings
finds every candidate; the survivors are then verified exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from riskloom.llm.tables import connected_components, stage
from riskloom.llm.words import with_text_columns

SHINGLE_WORDS = 3
#: Differing bits at which fingerprints link; the midpoint search below is made for two.
MAX_BITS = 2
_HASH_SEED = 42
#: First bit of each segment.
_SEGMENTS = range(0, 63, 3)
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a UTF-8 text, as an unsigned integer.

    ``bytes.lower`` and ``bytes.split`` touch ASCII letters and white space only.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*[words[i:] for i in range(shingle_words)])
    if len(words) < shingle_words:
        shingles = [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), _HASH_SEED) for s in shingles], ">u8")
    columns = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    ones = (np.bincount(columns.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS).ravel()
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, text_col: str = "text", name: str = "fingerprint",
                      shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Append the SimHash of each text as a (signed) long; null and wordless texts give 0."""
    def make():
        def column(texts: pa.Array) -> list[pa.Array]:
            prints = [fingerprint(t.as_py() or b"", shingle_words) for t in texts.cast(pa.large_binary())]
            return [pa.array(np.array(prints, np.uint64).view(np.int64))]
        return column
    return with_text_columns(docs, text_col, [StructField(name, LongType())], make)


def _segment_counts(p: Column) -> Column:
    """Bit counts of the segments, packed into one long with three bits for each."""
    firsts = F.lit(sum(1 << i for i in _SEGMENTS))
    counts = [F.shiftrightunsigned(p, i).bitwiseAND(firsts) for i in range(3)]
    return counts[0] + counts[1] + counts[2] + F.shiftleft(F.shiftrightunsigned(p, 63), _SEGMENTS[-1])


def _signed(x: int) -> int:
    return x - 2**64 if x >= 2**63 else x


def _grid_cells(counts: Column) -> Column:
    """Cells at Manhattan distance 0 or 1; two embeddings at distance 2 or less share one."""
    cells = [counts]
    for shift in _SEGMENTS:
        count, one = F.shiftrightunsigned(counts, shift).bitwiseAND(F.lit(7)), F.lit(1 << shift)
        most = 4 if shift == _SEGMENTS[-1] else 3
        cells += [F.when(count < most, counts + one), F.when(count > 0, counts - one)]
    return F.array_compact(F.array(*cells))


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join exactly the fingerprints within two bits of each other.

    ``prints`` has one ``fingerprint`` per row, each once.  The grid join drops those that
    share no cell with another.  Two fingerprints differ in at most two bits if and only if some
    value is within one bit of both, so verification groups the survivors by those values
    and links each to the smallest of its group: a group has at most 65 members, and
    no pairs are formed inside dense groups, yet none is lost to the components.
    """
    cells = prints.select("fingerprint",
                          F.explode(_grid_cells(_segment_counts(F.col("fingerprint")))).alias("cell"))
    shared = cells.groupBy("cell").agg(F.count("*").alias("n")).filter("n > 1").select("cell")
    near = stage(cells.join(shared, "cell", "left_semi").select("fingerprint").distinct(), "candidates")
    flips = F.array(F.col("fingerprint"), *[F.col("fingerprint").bitwiseXOR(F.lit(_signed(1 << i)))
                                            for i in range(64)])
    middle = (near.select("fingerprint", F.explode(flips).alias("middle"))
              .groupBy("middle").agg(F.collect_list("fingerprint").alias("members"))
              .filter(F.size("members") > 1))
    return (middle.select(F.array_min("members").alias("a"), F.explode("members").alias("b"))
            .filter("a != b").distinct())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: id, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most two
    differing bits.  Null, empty and wordless texts have fingerprint 0 and link
    like any other; rows with a null id are grouped but name no group; repeated
    rows are kept.
    """
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    prints = stage(with_fingerprints(narrow, shingle_words=shingle_words).drop("text"), "fingerprints")
    by_print = stage(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct_prints")
    roots = stage(connected_components(fingerprint_links(by_print)), "components")
    of_root = (by_print.join(roots, by_print.fingerprint == roots.node)
               .groupBy("root").agg(F.min("first_id").alias("component_id")))
    linked = roots.join(of_root, "root").select(F.col("node").alias("fingerprint"), "component_id")
    # Staged, so that the last join can split a fingerprint that very many documents share.
    groups = stage(by_print.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")), "groups")
    return (prints.join(groups, "fingerprint")
            .select(F.col("id").alias(id_col), "fingerprint", "component_id"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint in hexadecimal."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(docs).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
