"""Streaming jobs on links. Their results do not depend on arrival order or batch boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfactor.functions.lines import parse_edges
from rankfactor.functions.scalars import utc_day
from rankfactor.operators.graph import explode_edge_endpoints, valid_edges
from rankfactor.operators.pagerank import MAX_ITER, RESET_PROB, TOLERANCE, pagerank
from rankfactor.options import require_positive
from rankfactor.plans.lineage import materialize, store_and_measure, temporary_tables
from rankfactor.plans.ordering import top_per_group
from rankfactor.plans.parallel import run_concurrently
from rankfactor.plans.sessions import moved
from rankfactor.sources.snapshots import SnapshotStore
from rankfactor.streaming.job import StreamJob
from rankfactor.streaming.merged_table import MergeOnReadTable


class LinkIngest(StreamJob):
    """Parses ``line_id, line`` rows into deduplicated edges; malformed lines go to ``rejects``."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.edges = MergeOnReadTable(
            spark,
            f"{root}/edges",
            "src BIGINT, dst BIGINT, n_lines BIGINT, first_line_id BIGINT",
            {"n_lines": "sum(n_lines)", "first_line_id": "min(first_line_id)"},
        )
        self.rejects = MergeOnReadTable(
            spark, f"{root}/rejects", "line_id BIGINT, line STRING", {}
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_edges(batch).selectExpr(
            "*", "1L AS n_lines", "line_id AS first_line_id"
        )
        run_concurrently(
            self.spark,
            lambda: self.edges.add(parsed.filter("well_formed"), batch_id),
            lambda: self.rejects.add(parsed.filter("NOT well_formed"), batch_id),
        )

    def result(self) -> DataFrame:
        return self.edges.read()


class LiveDegrees(StreamJob):
    """Maintains each vertex's in-degree, out-degree and last-seen timestamp."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.degrees = MergeOnReadTable(
            spark,
            f"{root}/degrees",
            "id BIGINT, out_degree BIGINT, in_degree BIGINT, last_seen_at TIMESTAMP",
            {
                "out_degree": "sum(out_degree)",
                "in_degree": "sum(in_degree)",
                "last_seen_at": "max(last_seen_at)",
            },
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        endpoints = explode_edge_endpoints(
            valid_edges(batch), "seen_at AS last_seen_at"
        ).selectExpr(
            "*", "bigint(outgoing) AS out_degree", "bigint(NOT outgoing) AS in_degree"
        )
        self.degrees.add(endpoints, batch_id)

    def result(self) -> DataFrame:
        return self.degrees.read()


class DailyTopTargets(StreamJob):
    """Maintains the top ``n`` vertices by distinct source count for each UTC day of ``seen_at``.

    Each batch increments the stored counts for edges not yet seen that day. Counts only increase,
    so a day's top ``n`` is recomputed from its previous top ``n`` and the updated vertices.
    """

    def __init__(self, spark: SparkSession, root: str, n: int = 10):
        super().__init__(spark, root)
        self.n = n
        self.sightings = MergeOnReadTable(
            spark,
            f"{root}/sightings",
            "dst BIGINT, src BIGINT, seen_day DATE",
            {},
            "seen_day",
        )
        self.counts = MergeOnReadTable(
            spark,
            f"{root}/counts",
            "dst BIGINT, n_sources BIGINT, seen_day DATE",
            {"n_sources": "sum(n_sources)"},
            "seen_day",
        )
        self.lists = MergeOnReadTable(
            spark,
            f"{root}/lists",
            "seen_day DATE, revision BIGINT,"
            " targets ARRAY<STRUCT<place: INT, dst: BIGINT, n_sources: BIGINT>>",
            {"revision": "max(revision)", "targets": "max_by(targets, revision)"},
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        edges = valid_edges(batch.dropna(subset="seen_at"))
        edges = edges.select(
            "dst", "src", utc_day("seen_at").alias("seen_day")
        ).distinct()
        with temporary_tables(self.spark):
            days = F.collect_set(F.unix_date("seen_day")).alias("days")
            edges, metrics = store_and_measure(moved(edges, self.spark), days)
            dates = [F.date_from_unix_date(F.lit(day)) for day in metrics["days"]]
            day_filter = F.col("seen_day").isin(dates)
            existing_edges = self.sightings.read_some(edges, day_filter)
            new_edges = materialize(
                edges.join(existing_edges, edges.columns, "left_anti")
            )
            self.counts.add(new_edges.selectExpr("*", "1L AS n_sources"), batch_id)
            updated = self.counts.read_some(
                new_edges.select("seen_day", "dst").distinct(), day_filter
            )
            self._revise(
                updated.unionByName(self.result().filter(day_filter).drop("place")),
                batch_id,
            )
            # Commit the deduplication state last so a replayed batch finds the same new edges.
            self.sightings.add(new_edges, batch_id)

    def _revise(self, candidates: DataFrame, batch_id: int) -> None:
        counts = candidates.groupBy("seen_day", "dst").agg(
            F.max("n_sources").alias("n_sources")
        )
        top_targets = (
            top_per_group(counts, ["seen_day"], [F.desc("n_sources"), "dst"], self.n)
            .groupBy("seen_day")
            .agg(F.expr("collect_list(struct(place, dst, n_sources)) AS targets"))
        )
        self.lists.add(
            top_targets.selectExpr("*", f"{batch_id}L AS revision"), batch_id
        )

    def result(self) -> DataFrame:
        return self.lists.read().selectExpr("seen_day", "inline(targets)")


class IncrementalRanker(StreamJob):
    """Adds links to a stored graph and publishes its PageRank every ``publish_every`` batches."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        publish_every: int = 1,
        max_iter: int = MAX_ITER,
        reset_prob: float = RESET_PROB,
        tol: float = TOLERANCE,
    ):
        super().__init__(spark, root)
        require_positive(publish_every=publish_every)
        self.publish_every = publish_every
        self.settings = {"max_iter": max_iter, "reset_prob": reset_prob, "tol": tol}
        self.graph = MergeOnReadTable(
            spark, f"{root}/graph", "src BIGINT, dst BIGINT, n BIGINT", {"n": "sum(n)"}
        )
        self.rankings = SnapshotStore(spark, f"{root}/rankings")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.graph.add(valid_edges(batch).selectExpr("src", "dst", "1L AS n"), batch_id)
        if batch_id % self.publish_every == 0:
            self.flush()

    def flush(self) -> None:
        """Publish a ranking now, unless the latest one already covers the whole graph."""
        batch_id = self.graph.last_batch()
        published = self.rankings.latest()
        if batch_id is None or (published and published.number == batch_id):
            return
        scores = pagerank(self.graph.read(), weight="n", **self.settings).scores()
        self.rankings.commit(
            batch_id, table=self.rankings.write(scores.select("id", "score"))
        )

    def result(self) -> DataFrame:
        published = self.rankings.latest()
        tables = [published.notes["table"]] if published else []
        return self.rankings.read("id BIGINT, score DOUBLE", *tables)
