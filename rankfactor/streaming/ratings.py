"""Streaming jobs for ratings: matrix upserts, hourly error metrics, and online training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfactor.functions.scalars import utc_day, utc_hour
from rankfactor.functions.update_rules import GradientStep
from rankfactor.model import SIDES_SCHEMA, Model
from rankfactor.operators.blocked import blocked
from rankfactor.operators.evaluation import score_entries
from rankfactor.operators.graph import weighted_edges
from rankfactor.operators.matrix import REG, matched_entries
from rankfactor.operators.nmf import LEARN_RATE
from rankfactor.options import require_positive
from rankfactor.sources.snapshots import SnapshotStore
from rankfactor.sources.tables import EDGE_SCHEMA
from rankfactor.streaming.job import StreamJob
from rankfactor.streaming.merged_table import MergeOnReadTable


class RatingUpsert(StreamJob):
    """Upserts ratings, keeping the latest by ``rated_at`` for each ``(src, dst)`` key.

    Ties are broken by the latest ``loaded_at``, then the highest weight. A null ``rated_at`` sorts
    as the oldest, and a late-arriving row never overwrites a newer rating.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.cells = MergeOnReadTable(
            spark,
            f"{root}/cells",
            "src BIGINT, dst BIGINT,"
            " rating STRUCT<rated_at: TIMESTAMP, loaded_at: TIMESTAMP, weight: DOUBLE>",
            {"rating": "max(rating)"},
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        rating = F.struct("rated_at", "loaded_at", "weight")
        self.cells.add(weighted_edges(batch_df).withColumn("rating", rating), batch_id)

    def result(self) -> DataFrame:
        return self.cells.read().select(
            "src", "dst", "rating.weight", "rating.rated_at"
        )


class HourlyError(StreamJob):
    """Aggregates a fixed model's error metrics by ``split`` and UTC hour of ``rated_at``."""

    def __init__(self, spark: SparkSession, root: str, model: Model):
        super().__init__(spark, root)
        self.model = model
        self.hours = MergeOnReadTable(
            spark,
            f"{root}/hours",
            "split STRING, hour_start TIMESTAMP, n_matched BIGINT, n_unmatched BIGINT,"
            " squared_error DOUBLE, max_residual DOUBLE, min_residual DOUBLE",
            {
                "n_matched": "sum(n_matched)",
                "n_unmatched": "sum(n_unmatched)",
                "squared_error": "sum(squared_error)",
                "max_residual": "max(max_residual)",
                "min_residual": "min(min_residual)",
            },
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        entries = weighted_edges(batch_df).withColumn(
            "hour_start", utc_hour("rated_at")
        )
        metrics = score_entries(
            entries.dropna(subset="hour_start"), self.model
        ).selectExpr(
            "split",
            "hour_start",
            "bigint(residual IS NOT NULL) AS n_matched",
            "bigint(residual IS NULL) AS n_unmatched",
            "residual * residual AS squared_error",
            "residual AS max_residual",
            "residual AS min_residual",
        )
        self.hours.add(metrics, batch_id)

    def result(self) -> DataFrame:
        return self.hours.read().selectExpr(
            "split",
            "hour_start",
            "n_matched",
            "n_unmatched",
            "sqrt(try_divide(squared_error, n_matched)) AS rmse",
            "max_residual",
            "min_residual",
        )


class OnlineTrainer(StreamJob):
    """Runs one iteration per UTC day of ``loaded_at``, on that day's entries, and stores the model.

    A day is trained once data for a later day arrives, or on :meth:`flush`, so it may span any
    number of micro-batches. Late entries for an already trained day are written to ``too_late``.
    The learning rate of a vector with ``n`` entries on a day is capped at ``1 / n``.
    """

    _ARRIVALS_SCHEMA = f"{EDGE_SCHEMA}, day INT"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        model: Model,
        learn_rate: float = LEARN_RATE,
        reg: float = REG,
    ):
        super().__init__(spark, root)
        require_positive(learn_rate=learn_rate, reg=reg)
        self._start = model
        self._rule = GradientStep(model.k, learn_rate, reg, cap_rate=True)
        # Arrivals are versioned by batch ID and list each table's days. Models are versioned by day.
        self.arrivals = SnapshotStore(spark, f"{root}/arrivals")
        self.models = SnapshotStore(spark, f"{root}/models")
        self.too_late = MergeOnReadTable(
            spark,
            f"{root}/too_late",
            f"{EDGE_SCHEMA}, day DATE, n BIGINT",
            {"n": "sum(n)"},
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        snapshot = self.arrivals.latest()
        if not snapshot or snapshot.number < batch_id:
            self._receive(batch_df, batch_id)
        self._train(self._waiting_days()[:-1])

    def flush(self) -> None:
        self._train(self._waiting_days())

    def result(self) -> DataFrame:
        """Return ``side, id, factors`` as of the last trained day."""
        snapshot = self.models.latest()
        if not snapshot:
            return self._start.sides()
        return self.models.read(SIDES_SCHEMA, *snapshot.notes["tables"])

    def _receive(self, batch_df: DataFrame, batch_id: int) -> None:
        day = F.unix_date(utc_day("loaded_at")).alias("day")
        table = self.arrivals.write(
            weighted_edges(batch_df).select("src", "dst", "weight", day)
        )
        staged_df = self.arrivals.read(self._ARRIVALS_SCHEMA, table)
        days = [row.day for row in staged_df.select("day").distinct().collect()]
        latest_model = self.models.latest()
        if latest_model and days and min(days) <= latest_model.number:
            late_df = staged_df.filter(F.col("day") <= latest_model.number).selectExpr(
                "*", "1L AS n"
            )
            self.too_late.add(
                late_df.withColumn("day", F.date_from_unix_date("day")), batch_id
            )
        self.arrivals.commit(batch_id, tables={**self._waiting(), table: days})

    def _waiting(self) -> dict[str, list[int]]:
        """Map each staged table to its untrained days, omitting tables that have none."""
        latest_arrivals = self.arrivals.latest()
        latest_model = self.models.latest()
        pending_days = {
            table: [
                day for day in days if not latest_model or day > latest_model.number
            ]
            for table, days in (
                latest_arrivals.notes["tables"] if latest_arrivals else {}
            ).items()
        }
        return {table: days for table, days in pending_days.items() if days}

    def _waiting_days(self) -> list[int]:
        return sorted({day for days in self._waiting().values() for day in days})

    def _train(self, days: list[int]) -> None:
        if not days:
            return
        k, vectors = self._start.k, self.result()
        entries = (
            self.arrivals.read(self._ARRIVALS_SCHEMA, *self._waiting())
            .filter(F.col("day").between(days[0], days[-1]))
            .withColumn("part", F.col("day") - days[0])
        )
        with blocked(
            matched_entries(entries, Model.from_sides(vectors, k)), k
        ) as matrix:
            # Vectors with no entries on these days are written once and shared across snapshots.
            unchanged = self.models.write(
                vectors.join(matrix.ids(), ["side", "id"], "left_anti")
            )
            state = matrix.start_from(vectors)
            for day in days:
                state = matrix.iterate(state, self._rule, part=day - days[0])
                table = self.models.write(state)
                self.models.commit(day, tables=[unchanged, table])
                state = self.models.read(state.schema, table)
