"""The undirected friend graph and message passing over its links.

The users are all ids that own or appear in a friend list. Two distinct users are friends if either lists the
other.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, count, lit, stack, zeroifnull

from kithlex.operators.friends.lists import EDGE, entries
from kithlex.operators.skew import (
    SALT,
    HotKeys,
    replicate_across_salts,
    fits_broadcast,
    hot_keys,
    salted_join,
    assign_salts,
    tasks_for,
)
from kithlex.settings import HOT_KEY_ROWS, SHUFFLE_PARTITIONS
from kithlex.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
    releasing_shuffles,
)

Send = Callable[[DataFrame], DataFrame]

# Number of iterations that run as one Spark query before the state is checkpointed.
STEPS_PER_CHECKPOINT = 3

# Estimated size of a row with an id and a few numeric columns.
ROW_BYTES = 32

# Messages are aggregated map-side, so a task can send this many for each row that it could hold.
MESSAGES_PER_ROW = 4

# Payload size at which a message counts double when sizing partitions.
_DOUBLING_BYTES = 256


@dataclass(frozen=True)
class Network:
    """A graph materialized in scratch storage for repeated reads."""

    edges: DataFrame
    """``(user_id, friend_id)``; each friendship appears in both directions unless the graph is directed."""
    users: DataFrame
    """``(user_id, friend_count)`` for all users, where ``friend_count`` is the out-degree."""
    user_count: int
    edge_count: int
    hubs: HotKeys | None
    """The users with too many edges for one task."""
    is_symmetric: bool = False
    """Whether every edge is known to appear in both directions."""

    @classmethod
    def of(cls, friend_lists: DataFrame, directed: bool = False) -> "Network":
        edges = entries(friend_lists).filter(col("user_id") != col("friend_id"))
        if not directed:
            edges = edges.select(stack(lit(2), *EDGE, *reversed(EDGE)).alias(*EDGE))
        edges = materialize(edges.distinct())
        degree_rows = edges.select("user_id", lit(1).alias("edges")).union(
            friend_lists.select("user_id", lit(0))
        )
        if directed:
            degree_rows = degree_rows.union(edges.select("friend_id", lit(0)))
        users, metrics = materialize_with_metrics(
            degree_rows.groupBy("user_id").agg(F.sum("edges").alias("friend_count")),
            users=count("*"),
            edges=zeroifnull(F.sum("friend_count")),
            any_hub=bool_or(col("friend_count") > HOT_KEY_ROWS.of(friend_lists)),
        )
        hubs = (
            hot_keys(users, "user_id", "friend_count") if metrics["any_hub"] else None
        )
        return cls(edges, users, metrics["users"], metrics["edges"], hubs, not directed)

    def loops(self) -> DataFrame:
        """Return a ``(user_id, friend_id)`` self-loop per user, which carries their own value to the next step."""
        return self.users.select("user_id", col("user_id").alias("friend_id"))

    def even_shares(self) -> DataFrame:
        """Return the edges with a ``share`` column, the reciprocal of the source user's out-degree."""
        with_degree = salted_join(self.edges, self.users, "user_id", self.hubs)
        return with_degree.select(*EDGE, (1 / col("friend_count")).alias("share"))

    def routing(
        self, links: DataFrame, payload_bytes: int = 0
    ) -> AbstractContextManager[Send]:
        """Return :func:`routing` sized for a per-user state of a few numeric columns plus ``payload_bytes``."""
        messages = (self.edge_count + self.user_count) * (
            1 + payload_bytes / _DOUBLING_BYTES
        )
        return routing(
            links, self.hubs, self.user_count * (ROW_BYTES + payload_bytes), messages
        )


@contextmanager
def routing(
    links: DataFrame,
    hubs: HotKeys | None,
    state_bytes: int,
    messages: float | None = None,
) -> Iterator[Send]:
    """Yield a function that sends each row of a DataFrame keyed by ``user_id`` along that user's outgoing links.

    In its result, ``user_id`` is the receiver and ``sender_id`` is the sender; other link columns are preserved.
    The links are partitioned once and cached, and results must be materialized before the context exits. A query's
    shuffle files are released as soon as its result is materialized.

    ``state_bytes`` is an upper bound on the size of the DataFrames sent. Within the session's broadcast threshold,
    they are broadcast to links partitioned by receiver, so a step needs no shuffle. Above it, the links are
    sort-merge joined on the sender, with ``hubs`` salted across partitions. If the number of ``messages`` per step is
    given, only as many partitions as needed are used, so that more messages are aggregated before the shuffle.
    """
    use_broadcast = fits_broadcast(links, state_bytes)
    if use_broadcast:
        keys = ["friend_id"]
    elif hubs:
        keys, links = ["user_id", SALT], assign_salts(links, "user_id", hubs)
    else:
        keys = ["user_id"]
    if use_broadcast:
        partitions = links.sparkSession.sparkContext.defaultParallelism
    else:
        partitions = (
            SHUFFLE_PARTITIONS.of(links)
            if messages is None
            else tasks_for(links, messages / MESSAGES_PER_ROW)
        )
    cached_links = (
        links.repartition(partitions, *keys).sortWithinPartitions(*keys).persist()
    )

    def send(values: DataFrame) -> DataFrame:
        if use_broadcast:
            joined = cached_links.join(broadcast(values), "user_id")
        else:
            values = replicate_across_salts(values, "user_id", hubs) if hubs else values
            joined = cached_links.join(
                values.repartition(partitions, *keys).hint("merge"), keys
            ).drop(SALT)
        return joined.withColumnsRenamed(
            {"user_id": "sender_id", "friend_id": "user_id"}
        )

    try:
        with releasing_shuffles(links.sparkSession):
            yield send
    finally:
        cached_links.unpersist()


def repeat(
    step: Callable[[DataFrame], DataFrame],
    state: DataFrame,
    iterations: int,
    checkpoint_interval: int = STEPS_PER_CHECKPOINT,
) -> DataFrame:
    """Iterate ``step``, checkpointing periodically and at the end. The step should read its input state only once."""
    checkpointer = IterationCheckpointer()
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % checkpoint_interval == 0 or iteration == iterations:
            state, _ = checkpointer.checkpoint(state)
    return state


def relabel(edges: DataFrame, groups: DataFrame, hubs: HotKeys | None) -> DataFrame:
    """Replace both endpoints of each edge with their ``group_id`` from the ``(user_id, group_id)`` mapping."""
    # Keep the original ids until both joins are done, since salting needs them to distinguish a hub's rows.
    for endpoint in EDGE:
        edges = salted_join(
            edges,
            groups.select("user_id", "group_id").toDF(endpoint, f"{endpoint}_group"),
            endpoint,
            hubs,
        )
    return edges.drop(*EDGE).withColumnsRenamed(
        {f"{endpoint}_group": endpoint for endpoint in EDGE}
    )
