"""Co-investment graph, with edges weighted by the number of funding events two investors share."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.network.pairs import participations
from fundlens.operators.joins import repeated_join, skew_join, tiled_join
from fundlens.schema import EVENT_COLUMNS
from fundlens.sources.scratch import materialise, materialise_with_count

CROWD_SIZE = 64

Gather = Callable[..., DataFrame]


def compute_node_signatures(participants: DataFrame) -> DataFrame:
    """Hash each ``node``'s rows into a signature (``kind``).

    Nodes in exactly the same large events share a signature and have the same co-investors in those
    events, so large events can be processed per signature rather than per node.
    """
    hash_cols = participants.drop("node").columns
    digests = (F.hex(F.bit_xor(F.xxhash64(F.lit(salt), *hash_cols))) for salt in (0, 1))
    return materialise(
        participants.groupBy("node").agg(F.concat_ws("-", *digests).alias("kind"))
    )


class CoInvestmentGraph:
    """The full co-investment graph, stored in space linear in the number of deals.

    Attributes:
        investors: Each participating ``investor`` and its ``node`` ID. IDs sort in name order.
        links: Edges with a ``weight`` between ``node`` and ``neighbour``, in both directions, from
            events with at most ``crowd_size`` investors.
        crowds: Large events, which are never expanded into pairs: one row per ``node`` and
            ``crowd``, a negative event ID. None if no event exceeds ``crowd_size`` investors.
    """

    def __init__(self, deals: DataFrame, crowd_size: int = CROWD_SIZE):
        participants = materialise(participations(deals))
        names = participants.select("investor").distinct().orderBy("investor")
        self.investors = materialise(
            names.withColumn("node", F.monotonically_increasing_id())
        )
        members = skew_join(
            participants, self.investors, ["investor"], spread_by=EVENT_COLUMNS
        )

        large_events = (
            participants.groupBy(*EVENT_COLUMNS)
            .count()
            .filter(F.col("count") > crowd_size)
        )
        event_id = (-1 - F.monotonically_increasing_id()).alias("crowd")
        large_events, num_large_events = materialise_with_count(
            large_events.select(*EVENT_COLUMNS, event_id)
        )
        self.crowds = None
        if num_large_events:
            members = skew_join(
                members, large_events, EVENT_COLUMNS, spread_by=["node"], how="left"
            )
            self.crowds = materialise(
                members.filter("crowd IS NOT NULL").select("crowd", "node")
            )
            members = members.filter("crowd IS NULL")

        self.links = materialise(
            members.groupBy(*EVENT_COLUMNS)
            .agg(F.collect_list("node").alias("team"))
            .select(F.explode("team").alias("node"), "team")
            .select("node", F.explode("team").alias("neighbour"))
            .filter(F.col("node") != F.col("neighbour"))
            .groupBy("node", "neighbour")
            .agg(F.count(F.lit(1)).alias("weight"))
        )

    def named(self, df: DataFrame, **node_cols: str) -> DataFrame:
        """Replace node ID columns with investor names, given as ``new_column="old_column"``."""
        for name_col, node_col in node_cols.items():
            names = self.investors.toDF("_name", node_col)
            joined = skew_join(df, names, [node_col], spread_by=df.columns, how="left")
            df = joined.withColumn(node_col, F.col("_name")).select(*df.columns)
            df = df.withColumnRenamed(node_col, name_col)
        return df

    @contextmanager
    def messaging(self) -> Iterator[Gather]:
        """Prepare the graph for iterative message passing and yield ``gather(values, agg_expr)``.

        ``gather`` sends each ``node``'s ``value`` to its neighbours. It returns every sender and
        receiver, with incoming messages aggregated by ``agg_expr`` as the new ``value``. The
        aggregate must be either the sum of ``weight`` times ``value``, or the min or max of
        ``value``, which includes the node's own. A sender's other columns are preserved. Set
        ``can_broadcast`` if ``values`` is small enough to broadcast.
        """
        with ExitStack() as stack:
            hop_joins = [
                stack.enter_context(
                    repeated_join(edges, "neighbour", spread_by=["node"])
                )
                for edges in self._routes()
            ]

            def gather(
                values: DataFrame, agg_expr: Column, can_broadcast: bool = False
            ) -> DataFrame:
                is_self_loop = F.col("node") == F.col("neighbour")
                passthrough_cols = values.drop("node", "value").columns
                passthrough_aggs = [
                    F.max(F.when(is_self_loop, F.col(name))).alias(name)
                    for name in passthrough_cols
                ]
                for join_hop in hop_joins:
                    messages = join_hop(
                        values.withColumnRenamed("node", "neighbour"), can_broadcast
                    )
                    values = messages.groupBy("node").agg(
                        agg_expr.alias("value"), *passthrough_aggs
                    )
                    can_broadcast = False
                return values

            yield gather

    def _routes(self) -> list[DataFrame]:
        """Return the weighted ``neighbour`` to ``node`` edges for each message-passing hop.

        A value crosses a large event in two hops: it is aggregated at a virtual event node, then
        sent to every participant. A self-loop of weight -1 cancels a participant's own contribution.
        """

        def build_edges(
            df: DataFrame, src_col: str, dst_col: str, weight: int
        ) -> DataFrame:
            return df.select(dst_col, src_col, F.lit(weight)).toDF(*self.links.columns)

        direct = self.links.union(build_edges(self.investors, "node", "node", 0))
        if self.crowds is None:
            return [direct]
        to_event = build_edges(self.crowds, "node", "crowd", 1)
        self_correction = build_edges(self.crowds, "node", "node", -1)
        from_event = build_edges(self.crowds, "crowd", "node", 1)
        passthrough = build_edges(self.investors, "node", "node", 1)
        return [
            direct.union(to_event).union(self_correction),
            from_event.union(passthrough),
        ]

    def strengths(self) -> DataFrame:
        """Return the ``strength`` (weighted degree) of each non-isolated ``node``."""
        weights = self.links.select("node", "weight")
        if self.crowds is not None:
            event_weights = self.crowds.groupBy("crowd").agg(
                (F.count(F.lit(1)) - 1).alias("weight")
            )
            participant_weights = skew_join(
                self.crowds, event_weights, ["crowd"], spread_by=["node"]
            )
            weights = weights.union(participant_weights.select("node", "weight"))
        return weights.groupBy("node").agg(F.sum("weight").alias("strength"))

    @cached_property
    def kinds(self) -> DataFrame:
        """Signatures of the nodes in large events; see ``compute_node_signatures``."""
        return compute_node_signatures(self.crowds)

    @cached_property
    def meetings(self) -> DataFrame:
        """Number of large events ``shared`` by each signature pair (``kind``, ``other_kind``).

        ``count`` is the number of nodes with the ``other_kind`` signature.
        """
        members = self.crowds.join(self.kinds, "node")
        signature_counts = materialise(members.groupBy("crowd", "kind").count())
        other_counts = signature_counts.withColumnRenamed("kind", "other_kind")
        overlaps = tiled_join(signature_counts.drop("count"), other_counts, ["crowd"])
        pairs = overlaps.groupBy("kind", "other_kind", "count")
        return materialise(pairs.agg(F.count(F.lit(1)).alias("shared")))

    def links_with_crowds(self) -> DataFrame:
        """Return ``links`` with the number of large events ``shared`` by each edge's endpoints."""
        if self.crowds is None:
            return self.links.withColumn("shared", F.lit(0))
        edges = self.links
        endpoint_cols = ["node", "neighbour"]
        signature_cols = ["kind", "other_kind"]
        for endpoint_col, signature_col in zip(
            endpoint_cols, signature_cols, strict=True
        ):
            signatures = self.kinds.toDF(endpoint_col, signature_col)
            edges = skew_join(
                edges,
                signatures,
                [endpoint_col],
                spread_by=endpoint_cols,
                how="left",
                keys_from=self.links,
            )
        joined = skew_join(
            edges, self.meetings, signature_cols, spread_by=endpoint_cols, how="left"
        )
        return joined.select(
            *self.links.columns, F.coalesce("shared", F.lit(0)).alias("shared")
        )

    def partner_counts(self) -> DataFrame:
        """Return the exact degree (``partners``) of each non-isolated ``node``."""
        partial_counts = (
            self.links_with_crowds().filter("shared = 0").select("node", F.lit(1))
        )
        if self.crowds is not None:
            signature_degrees = self.meetings.groupBy("kind").agg(
                (F.sum("count") - 1).alias("reach")
            )
            node_degrees = skew_join(
                self.kinds, signature_degrees, ["kind"], spread_by=["node"]
            )
            partial_counts = partial_counts.union(node_degrees.select("node", "reach"))
        grouped = partial_counts.toDF("node", "partners").groupBy("node")
        return grouped.agg(F.sum("partners").alias("partners"))
