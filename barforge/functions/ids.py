"""Row ids for staged bars.

A bar has no natural key: ``(symbol, date)`` repeats when a day is reloaded,
and whole-row copies exist.  Every row still needs its own id, and the id must
be the same when a job reruns on the same input, whatever the split of the
input.  We therefore derive ids from the row's content plus an occurrence
number that tells identical copies apart:

    id = hash(layer salt, market, content fingerprint, occurrence)

Identical copies are interchangeable, so numbering them 1..k in any order gives
the same set of (row, id) pairs on every run.

Numbering copies must not route a whole copy group through one task: a single
group of copies may hold a large share of the table.  :func:`number_copies`
therefore finds rows that may have copies with a partially-aggregated count of
half fingerprints, leaves all others alone (occurrence 1, no shuffle), and numbers the copies
within (fingerprint, input partition) pieces, adding per-piece offsets from a
small prefix sum.  No group larger than one input partition meets one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FINGERPRINT = "_fp"
OCCURRENCE = "_occ"

# Id width in hex characters: 128 bits, collision-free in practice at 10^12 rows.
ID_HEX_CHARS = 32

# Above this many repeated fingerprints the copy lookup is shuffled, not broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000


def _null_pattern(cols: Sequence[Column]) -> Column:
    """A bitmask of which columns are NULL; hashes skip NULLs, so without it
    (NULL, 5) and (5, NULL) would hash alike."""
    mask = F.lit(0).cast("long")
    for i, c in enumerate(cols):
        mask = mask + F.when(c.isNull(), F.lit(1 << (i % 62))).otherwise(F.lit(0))
    return mask


def _hash128(cols: Sequence[Column]) -> tuple[Column, Column]:
    """Two 64-bit hashes with different salts: a 128-bit digest of ``cols``."""
    pattern = _null_pattern(cols)
    return (F.xxhash64(F.lit("h1"), pattern, *cols), F.xxhash64(F.lit("h2"), pattern, *cols))


def row_fingerprint(columns: Sequence[str]) -> Column:
    """A 128-bit digest of the values of ``columns`` (a struct of two longs);
    NULL differs from every value and types are hashed natively."""
    h1, h2 = _hash128([F.col(c) for c in columns])
    return F.struct(h1.alias("h1"), h2.alias("h2"))


def _hex64(x: Column) -> Column:
    return F.lpad(F.lower(F.hex(x)), 16, "0")


def hashed_id(*parts: Column | str) -> Column:
    """A 32-hex-character id hashed from the given parts (literals or columns)."""
    cols = [F.lit(p) if isinstance(p, str) else p for p in parts]
    h1, h2 = _hash128(cols)
    return F.concat(_hex64(h1), _hex64(h2))


def packed_id(x: Column) -> Column:
    """A hashed id as 16 bytes, half its length as text.  Never NULL, so that
    joins on it don't compute the id once more to look for NULLs."""
    return F.coalesce(F.unhex(x), F.lit(b""))


def unpacked_id(x: Column) -> Column:
    """The hashed id that :func:`packed_id` made shorter."""
    return F.lower(F.hex(x))


def random_id() -> Column:
    """A random version-4 UUID per row, new on every run."""
    return F.expr("uuid()")


def number_copies(df: DataFrame, columns: Sequence[str], *,
                  broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                  materialize=None) -> DataFrame:
    """Add ``_fp`` (content fingerprint of ``columns``) and ``_occ`` (1..k among
    the k rows with that fingerprint).

    ``materialize(df, name) -> DataFrame`` stores the small table of repeated
    fingerprints once so it is neither recomputed nor collected; without it the
    table is recomputed where used.
    """
    keyed = (df.withColumn(FINGERPRINT, row_fingerprint(columns))
               .withColumn("_pid", F.spark_partition_id()))

    # Half a fingerprint is half as much to shuffle.  Different rows may share
    # one by chance; they are told apart by the whole one below.
    half = F.col(f"{FINGERPRINT}.h1")
    repeated = (keyed.groupBy(half.alias("_half"))
                .agg(F.count(F.lit(1)).alias("_copies"))
                .filter(F.col("_copies") > 1)
                .select("_half"))
    if materialize is not None:
        repeated = materialize(repeated, "repeated_fingerprints")
    n_repeated = repeated.count()
    if n_repeated == 0:
        return keyed.drop("_pid").withColumn(OCCURRENCE, F.lit(1).cast("long"))

    lookup = F.broadcast(repeated) if n_repeated <= broadcast_rows else repeated
    singles = (keyed.join(lookup, half == F.col("_half"), "left_anti")
               .drop("_pid").withColumn(OCCURRENCE, F.lit(1).cast("long")))
    copies = keyed.join(lookup, half == F.col("_half"), "left_semi")

    piece = Window.partitionBy(FINGERPRINT, "_pid").orderBy("_pid")
    ranked = copies.withColumn("_local", F.row_number().over(piece))
    before = (Window.partitionBy(FINGERPRINT).orderBy("_pid")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (copies.groupBy(FINGERPRINT, "_pid").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .select(FINGERPRINT, "_pid", "_offset"))
    numbered = (ranked.join(offsets, [FINGERPRINT, "_pid"])
                .withColumn(OCCURRENCE, (F.col("_offset") + F.col("_local")).cast("long"))
                .drop("_pid", "_local", "_offset"))
    return singles.unionByName(numbered)
