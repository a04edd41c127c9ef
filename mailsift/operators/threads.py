"""Email threading based on the Message-ID, In-Reply-To and References headers of triaged mail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.headers import message_ids
from mailsift.operators.graph import (
    MAX_EDGES_PER_TASK,
    find_chain_roots,
    connected_components,
)
from mailsift.operators.skew import as_of_join, lookup_join
from mailsift.operators.triage import KEYWORD, is_rejected
from mailsift.sources.tables import MESSAGE_KEY, deduplicate_messages
from mailsift.storage.scratch import materialize


def build_conversation_threads(
    triaged: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Assign each message to a thread and return it with that thread's statistics.

    These are the lowest uid, the size, the rejection count and whether only part of the thread was
    rejected. Messages in a mailbox belong to the same thread if they share a message id. Each is
    linked only to the lowest uid with that id, so an id on n messages yields n edges instead of
    one per pair.
    """
    ids = F.concat(*map(message_ids, ("message_id", "in_reply_to", "references")))
    messages = triaged.filter("fetched").select(
        *MESSAGE_KEY,
        is_rejected().alias("rejected"),
        F.array_distinct(ids).alias("ids"),
    )
    messages = materialize(deduplicate_messages(messages))

    id_refs = messages.select(*MESSAGE_KEY, F.explode("ids").alias("id"))
    id_stats = id_refs.groupBy("mailbox", "id").agg(
        F.min("uid").alias("other"), F.count("*").alias("n")
    )
    edges = lookup_join(
        id_refs, id_stats.filter("n > 1"), ["mailbox", "id"], salt_by=["uid"]
    )

    members = messages.drop("ids").join(
        connected_components(edges, max_task_edges), MESSAGE_KEY, "left"
    )
    members = materialize(
        members.withColumn("component", F.coalesce("component", "uid"))
    )
    threads = members.groupBy("mailbox", "component").agg(
        F.min("uid").alias("thread_uid"),
        F.count("*").alias("thread_size"),
        F.count_if("rejected").alias("thread_rejected"),
    )
    is_split = (
        F.col("thread_rejected").between(1, F.col("thread_size") - 1).alias("is_split")
    )
    return lookup_join(
        members, threads, ["mailbox", "component"], salt_by=["uid"]
    ).select(*MESSAGE_KEY, "thread_uid", "thread_size", "thread_rejected", is_split)


def trace_keyword_origins(
    triaged: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Trace each keyword rejection to its earliest reply-chain ancestor rejected for that keyword.

    A reply's parent is the latest earlier message in the same mailbox whose Message-ID matches
    the reply's In-Reply-To header.
    """
    messages = triaged.filter("fetched").select(
        *MESSAGE_KEY,
        F.when(triaged.outcome == KEYWORD, triaged.detail).alias("keyword"),
        F.get(message_ids("message_id"), 0).alias("id"),
        F.get(message_ids("in_reply_to"), 0).alias("answers"),
    )
    messages = materialize(deduplicate_messages(messages))
    rejections = messages.filter("keyword is not null").select(
        *MESSAGE_KEY, "keyword", messages.answers.alias("id")
    )
    replies = as_of_join(
        rejections.filter("id is not null"),
        messages.filter("id is not null").withColumn(
            "parent", F.struct("uid", "keyword")
        ),
        group=["mailbox", "id"],
        time="uid",
        name="parent",
        strictly_before=True,
    )
    edges = replies.filter("parent.keyword = keyword").withColumn(
        "other", F.col("parent.uid")
    )
    return rejections.join(
        find_chain_roots(edges, max_task_edges), MESSAGE_KEY, "left"
    ).select(
        *MESSAGE_KEY,
        "keyword",
        F.coalesce("origin", "uid").alias("origin_uid"),
        F.zeroifnull("hops").cast("int").alias("hops"),
    )
