"""Tables with one row per key, supporting upserts whose cost scales with the batch size."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertide.operators.conform import SchemaChange, conform_strictly
from ordertide.session import materialize
from ordertide.sources.manifest import Manifest, TableVersion

log = logging.getLogger(__name__)

# Reduces rows to one per key. Applying it incrementally must match applying it to all rows at once.
MergeRule = Callable[[DataFrame], DataFrame]
# Maps each of a table's folders to its row count, oldest first.
Layers = dict[str, int]

MAX_BROADCAST_KEYS = 2_000_000


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per non-null key, stored as key-sorted Parquet layers.

    Each merge appends a layer with only the upserted rows, and reads take each key from its latest
    layer. When ``max_layers`` is exceeded, the newest layers are compacted into one. A larger layer
    is included only once they reach half its size, which bounds write amplification. Every change
    is committed atomically, together with the id of the last batch it includes.
    """

    spark: SparkSession
    path: str
    key: str = "order_id"
    max_layers: int = 8

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._manifest.current() is not None

    def read(self) -> DataFrame:
        """Read the current snapshot. The base layer is not shuffled while the others are small."""
        version = self._manifest.required()
        return self._newest(version.schema, version.notes["layers"])

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows matching ``keys``, which must be unique and is evaluated twice.

        Filtering on the key range lets the scan skip most sorted files using min/max statistics.
        """
        # Collect the bounds as strings so timestamps round-trip without time zone conversion.
        bounds = (agg_func(self.key).cast("string") for agg_func in (F.min, F.max))
        key_count, *bounds = keys.agg(F.count("*"), *bounds).first()
        min_key, max_key = (
            F.lit(bound).cast(keys.schema[self.key].dataType) for bound in bounds
        )
        candidates = self.read().filter(F.col(self.key).between(min_key, max_key))
        return candidates.join(
            _broadcast_keys_if_small(keys.select(self.key), key_count),
            self.key,
            "left_semi",
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        self._commit(df.schema, self._stage(df), batch_id=None)

    def merge(
        self,
        incoming: DataFrame,
        rule: MergeRule | None = None,
        batch_id: int | None = None,
    ) -> SchemaChange:
        """Upsert rows by key and return the resulting schema change.

        ``rule`` resolves all incoming and stored rows for a key to a single row. Without it,
        ``incoming`` must have one row per key, which replaces the stored row. A merge with the same
        ``batch_id`` as the previous one is treated as a retry and is a no-op.

        The table adopts the schema of ``incoming``. If the schemas differ, all stored rows are
        rewritten with the new schema, with nulls in added columns.
        """
        version = self._manifest.current()
        if version and batch_id is not None and batch_id == version.notes["batch_id"]:
            return SchemaChange()
        incoming = rule(incoming) if rule else incoming
        if version is None:
            self._commit(incoming.schema, self._stage(incoming), batch_id)
            return SchemaChange()

        layers = version.notes["layers"]
        if schema_change := SchemaChange.between(version.schema, incoming.schema):
            log.info("%s changes shape: %s", self.path, schema_change)
            layers = self._stage(conform_strictly(self.read(), incoming.schema))
        if rule:
            incoming = materialize(incoming)
            existing = conform_strictly(self.rows_of(incoming), incoming.schema)
            incoming = rule(incoming.union(existing))
        self._commit(incoming.schema, layers | self._stage(incoming), batch_id)
        return schema_change

    @property
    def _manifest(self) -> Manifest:
        return Manifest(self.spark, self.path)

    def _stage(self, df: DataFrame) -> Layers:
        observation = Observation()
        sorted_df = df.sortWithinPartitions(self.key).observe(
            observation, F.count("*").alias("rows")
        )
        (folder,) = self._manifest.stage(sorted_df)
        return {folder: observation.get["rows"]} if observation.get["rows"] else {}

    def _commit(self, schema: StructType, layers: Layers, batch_id: int | None) -> None:
        if len(layers) > self.max_layers:
            entries = list(layers.items())
            sizes = list(layers.values())
            compact_from = len(layers) - 2
            while compact_from and sizes[compact_from - 1] <= 2 * sum(
                sizes[compact_from:]
            ):
                compact_from -= 1
            layers = dict(entries[:compact_from]) | self._stage(
                self._newest(schema, dict(entries[compact_from:]))
            )
        metadata = {"layers": layers, "batch_id": batch_id}
        self._manifest.commit(TableVersion(schema, list(layers), metadata))

    def _newest(self, schema: StructType, layers: Layers) -> DataFrame:
        if len(layers) < 2:
            return self._manifest.read(schema, list(layers))
        base, *deltas = (self._manifest.read(schema, [folder]) for folder in layers)
        indexed_deltas = (
            df.withColumn("layer", F.lit(index)) for index, df in enumerate(deltas)
        )
        changes = reduce(DataFrame.union, indexed_deltas)
        changed_keys = _broadcast_keys_if_small(
            changes.select(self.key), sum([*layers.values()][1:])
        )
        if len(deltas) > 1:
            layer_rank = F.row_number().over(
                Window.partitionBy(self.key).orderBy(F.desc("layer"))
            )
            changes = changes.withColumn("layer", layer_rank).filter("layer = 1")
        unchanged = base.join(changed_keys, self.key, "left_anti")
        return changes.drop("layer").unionByName(unchanged)


def _broadcast_keys_if_small(keys: DataFrame, count: int) -> DataFrame:
    return F.broadcast(keys) if count <= MAX_BROADCAST_KEYS else keys
