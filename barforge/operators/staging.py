"""Pre-staging and staging: one keyed row per raw bar.

Pre-staging (``stg_m_1``) gives every raw row an id and keeps the known
columns.  Staging (``stg_m``) gives every row a fresh id that collides with no
pre-staging id, and turns the trade count into a whole number.  Neither removes
a row: repeated bars and reloads are kept, each with its own id.

Ids are deterministic by default (``id_mode="hashed"``): the same input gives
the same ids on every run, however it is split, so incremental merges on these
ids match the rows they should.  ``id_mode="uuid"`` reproduces the original
behaviour of a new random id per row on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.functions.counts import whole_count
from barforge.functions.ids import (FINGERPRINT, OCCURRENCE, hashed_id, number_copies, packed_id, random_id,
                                    row_fingerprint, unpacked_id)
from barforge.markets import MarketSpec, market_spec
from barforge.operators.joins import broadcast_if_small
from barforge.schemas import PRESTAGE_COLUMNS, RAW_HISTORY_COLUMNS, STAGE_COLUMNS

ID_MODES = ("hashed", "uuid")

# Salts that keep the id layers apart, so one layer's ids never equal another's.
PRESTAGE_SALT = "prestage"
STAGE_SALT = "stage"
REKEY_SALT = "rekey"


def _check_mode(id_mode: str) -> None:
    if id_mode not in ID_MODES:
        raise ValueError(f"id_mode must be one of {ID_MODES}, not {id_mode!r}")


def prestage(raw: DataFrame, market: str | MarketSpec, *, id_mode: str = "hashed",
             materialize=None) -> DataFrame:
    """``stg_m_1``: an id plus the twelve known columns of every raw row.

    Stock rounds the trade count to a whole number here; forex and crypto keep
    the raw double.  ``extracted_at`` and unknown columns are dropped.
    """
    _check_mode(id_mode)
    spec = market_spec(market)
    if id_mode == "hashed":
        return prestage_numbered(numbered_bars(raw, materialize=materialize), spec)
    return _known_columns(raw.withColumn("id", random_id()), spec)


def numbered_bars(raw: DataFrame, *, materialize=None) -> DataFrame:
    """The known columns of every raw row and its number among exact copies:
    all that its hashed ids follow from."""
    known = [c for c in RAW_HISTORY_COLUMNS if c in raw.columns]
    return number_copies(raw.select(*known), known, materialize=materialize).select(*known, OCCURRENCE)


def _with_prestage_id(numbered: DataFrame, spec: MarketSpec) -> DataFrame:
    values = [c for c in numbered.columns if c != OCCURRENCE]
    return (numbered.withColumn(FINGERPRINT, row_fingerprint(values))
                    .withColumn("id", hashed_id(PRESTAGE_SALT, spec.name, F.col(FINGERPRINT), F.col(OCCURRENCE))))


def stage_id(prestage: Column, spec: MarketSpec) -> Column:
    """The staging id that follows from a pre-staging id."""
    return hashed_id(STAGE_SALT, spec.name, prestage)


def prestage_numbered(numbered: DataFrame, market: str | MarketSpec) -> DataFrame:
    """``stg_m_1`` of the ``numbered_bars``."""
    spec = market_spec(market)
    return _known_columns(_with_prestage_id(numbered, spec), spec)


def stage_numbered(numbered: DataFrame, market: str | MarketSpec, buckets: int) -> DataFrame:
    """``stg_m`` of the ``numbered_bars`` before any collision check, a partition for each bucket of the id.

    Ids don't compress, so the rows move without them: they are dealt out by the
    id that they will get, and get it where they arrive.
    """
    spec = market_spec(market)
    bucket = F.pmod(F.hash(stage_id(F.col("id"), spec)), F.lit(buckets))
    dealt = (_with_prestage_id(numbered, spec).select(*numbered.columns, bucket.alias("_bucket"))
             .repartitionById(buckets, F.col("_bucket")).drop("_bucket"))
    return fresh_ids(prestage_numbered(dealt, spec), spec)


def _known_columns(keyed: DataFrame, spec: MarketSpec) -> DataFrame:
    count = F.col("number_of_transaction")
    if spec.prestage_whole_count:
        count = whole_count(count)
    return keyed.withColumn("number_of_transaction", count).select(*PRESTAGE_COLUMNS)


def rekey_collisions(staged: DataFrame, existing_ids: DataFrame, *, id_mode: str = "hashed",
                     broadcast_rows: int | None = None) -> DataFrame:
    """Give a new id to every row whose id is also in ``existing_ids``; remove no row.

    The probe is a semi-join on the id column alone.  Colliding ids are
    expected to be absent, so in the common case the rows are returned as
    they are and no row-wide join happens.
    """
    return with_new_ids(staged, colliding_ids(staged, existing_ids, id_mode=id_mode, broadcast_rows=broadcast_rows),
                        id_mode=id_mode)


def colliding_ids(staged: DataFrame, existing_ids: DataFrame, *, id_mode: str = "hashed", bucketed: bool = True,
                  broadcast_rows: int | None = None) -> DataFrame | None:
    """The ids of ``staged`` that are also in ``existing_ids``, or None if there
    are none.  ``bucketed`` says that ``staged`` is stored by its id."""
    ids = staged.select("id")
    existing = existing_ids.select(F.col("id").alias("_id"))
    same = F.col("id") == F.col("_id")
    packed = id_mode == "hashed"         # half as much to shuffle
    if packed:
        existing = existing.select(packed_id(F.col("_id")).alias("_id"))
        if bucketed:
            same = F.col("id") == unpacked_id(F.col("_id"))
        else:
            ids = ids.select(packed_id(F.col("id")).alias("id"))
    clash = ids.join(existing, same, "left_semi").distinct()
    if packed and not bucketed:
        clash = clash.select(unpacked_id(F.col("id")).alias("id"))
    return broadcast_if_small(clash, broadcast_rows)


def with_new_ids(staged: DataFrame, lookup: DataFrame | None, *, id_mode: str = "hashed") -> DataFrame:
    """``staged`` with another id for each of the ``colliding_ids``."""
    if lookup is None:
        return staged
    new_id = (hashed_id(REKEY_SALT, F.col("id")) if id_mode == "hashed" else random_id())
    return (staged.join(lookup.withColumn("_clash", F.lit(True)), "id", "left")
            .withColumn("id", F.when(F.col("_clash"), new_id).otherwise(F.col("id")))
            .drop("_clash"))


def fresh_ids(prestaged: DataFrame, market: str | MarketSpec, *,
              id_mode: str = "hashed") -> DataFrame:
    """Every pre-staged row with a fresh id and a whole trade count, before
    any collision check.  The fresh id is derived from the row's pre-staging
    id, or drawn at random in uuid mode."""
    _check_mode(id_mode)
    spec = market_spec(market)
    fresh = (stage_id(F.col("id"), spec) if id_mode == "hashed"
             else random_id())
    return (prestaged
            .withColumn("id", fresh)
            .withColumn("number_of_transaction", whole_count(F.col("number_of_transaction")))
            .select(*STAGE_COLUMNS))


def stage(prestaged: DataFrame, market: str | MarketSpec, *, id_mode: str = "hashed",
          broadcast_rows: int | None = None) -> DataFrame:
    """``stg_m``: every pre-staged row with a fresh id that equals no
    pre-staging id, and a whole trade count.

    With random ids, store the result of :func:`fresh_ids` before checking
    collisions, so the checked ids are the stored ones.
    """
    staged = fresh_ids(prestaged, market, id_mode=id_mode)
    return rekey_collisions(staged, prestaged, id_mode=id_mode, broadcast_rows=broadcast_rows)
