"""Controversy scores from mutual reverts in each page's revision history.

Definitions, per (wiki, page), revisions in document order (ascending seq):

* editor: contributor id as text, else the IP text as given, else '' (all
  hidden editors of a page act as one editor);
* key of revision i: the hash of the revision just before it (NULL for the
  first revision and after a revision without a hash);
* revert event: revision i with a key that an earlier revision j also had;
  it links the editor of i (reverter) to the editor of the latest such j;
* mutual pair: editors a < b with events both ways; n is the number of those
  events, w the smaller of the two editors' edit counts on the page;
* score: E x sum(n * w) over all mutual pairs but the one with the largest n
  (ties: larger w), E being the number of editors in any mutual pair.

Every step is a window or an aggregate keyed by (wiki, page[, ...]); the
document-order lags use the skew-safe two-level form of ``previous_in_group``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editscape.operators.ordered import BLOCK, previous_in_group, shared_previous
from editscape.operators.revisions import distinct_pages
from editscape.session import stored

#: Articles at or above this score count as controversial in the summaries.
CONTROVERSY_THRESHOLD = 1000


def editor_identity(history: DataFrame) -> DataFrame:
    """wiki, page, seq, revision, editor (never NULL) for each history row."""
    editor = F.coalesce(F.col("contributor").cast("string"), F.col("ip"), F.lit(""))
    return history.select("wiki", "page", "seq", "revision", editor.alias("editor"))


def editor_edit_counts(identities: DataFrame) -> DataFrame:
    """wiki, page, editor, edits: each editor's revisions of the page."""
    return identities.groupBy("wiki", "page", "editor").agg(F.count(F.lit(1)).alias("edits"))


def _replaced_texts(history: DataFrame, block: int) -> DataFrame:
    """wiki, page, seq, revision, editor, key of the revisions that replaced a text which may have been replaced before."""
    editor = F.coalesce(F.col("contributor").cast("string"), F.col("ip"), F.lit("")).alias("editor")
    columns = ["wiki", "page", "seq", "revision"]
    if "replaced" in history.columns:
        return history.where("replaced is not null").select(*columns, editor, F.col("replaced").alias("key"))
    keyed = shared_previous(history.select(*columns, "sha1", editor), ["wiki", "page"], "seq", "sha1", block=block)
    return stored(keyed.select(*columns, "editor", F.col("prev_sha1").alias("key")), "replaced-texts")


def revert_events(history: DataFrame, block: int = BLOCK) -> DataFrame:
    """wiki, page, seq, revision, reverter, reverted, reverted_seq for each revert.

    Only texts that were replaced at least twice can have been restored, so the second
    document-order lag runs over the revisions that replaced them alone. They are known
    already in a history with numbered texts (``number_texts``). The history is read
    twice, so it should be stored if it takes work to derive.
    """
    matched = previous_in_group(_replaced_texts(history, block), ["wiki", "page", "key"], "seq", ["editor"], block=block)
    return matched.where(F.col("prev_seq").isNotNull()).select(
        "wiki",
        "page",
        "seq",
        "revision",
        F.col("editor").alias("reverter"),
        F.col("prev_editor").alias("reverted"),
        F.col("prev_seq").alias("reverted_seq"),
    )


def revert_pair_counts(events: DataFrame) -> DataFrame:
    """wiki, page, reverter, reverted, n: directed revert counts, self pairs included."""
    return events.groupBy("wiki", "page", "reverter", "reverted").agg(F.count(F.lit(1)).alias("n"))


def mutual_revert_pairs(pair_counts: DataFrame, edit_counts: DataFrame) -> DataFrame:
    """wiki, page, a, b, n, w for editors a < b who reverted each other."""
    a = F.least("reverter", "reverted")
    b = F.greatest("reverter", "reverted")
    pairs = (
        pair_counts.where(F.col("reverter") != F.col("reverted"))
        .groupBy("wiki", "page", a.alias("a"), b.alias("b"))
        .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("directions"))
        .where(F.col("directions") == 2)
    )
    sides = pairs.select("wiki", "page", "a", "b", "n", F.explode(F.array("a", "b")).alias("editor"))
    return (
        sides.join(edit_counts, ["wiki", "page", "editor"], "inner")
        .groupBy("wiki", "page", "a", "b")
        .agg(F.first("n").alias("n"), F.min("edits").alias("w"))
    )


def mutual_reverter_count(pairs: DataFrame) -> DataFrame:
    """wiki, page, num_users: distinct editors in any mutual pair of the page."""
    return (
        pairs.select("wiki", "page", F.explode(F.array("a", "b")).alias("editor"))
        .groupBy("wiki", "page")
        .agg(F.count_distinct("editor").alias("num_users"))
    )


def _ranked_pairs(pairs: DataFrame) -> DataFrame:
    w = Window.partitionBy("wiki", "page").orderBy(F.desc("n"), F.desc("w"), "a", "b")
    return pairs.withColumn("__rank", F.row_number().over(w))


def mutual_pairs_without_top(pairs: DataFrame) -> DataFrame:
    """Mutual pairs of each page except its single most active pair (largest n, then w)."""
    return _ranked_pairs(pairs).where(F.col("__rank") > 1).drop("__rank")


def weighted_without_top(n: str = "n", w: str = "w") -> Column:
    """Sum of n * w over a group's mutual pairs except the one with the largest n, then w.

    One aggregate that combines map-side, so no page's pairs have to be sorted.
    """
    top = F.max(F.struct(n, w))
    return F.sum(F.col(n) * F.col(w)) - top[n] * top[w]


def page_scores(pairs: DataFrame) -> DataFrame:
    """wiki, page, controversy_score for pages with at least one mutual pair."""
    weighted = pairs.groupBy("wiki", "page").agg(weighted_without_top().alias("weighted"))
    return weighted.join(mutual_reverter_count(pairs), ["wiki", "page"]).select(
        "wiki", "page", (F.col("num_users") * F.col("weighted")).alias("controversy_score")
    )


class Controversy:
    """The controversy relations of one history, each built when first asked for."""

    def __init__(self, history: DataFrame, block: int = BLOCK):
        self.history, self.block = history, block

    @cached_property
    def editor_identity(self) -> DataFrame:
        return editor_identity(self.history)

    @cached_property
    def editor_edit_counts(self) -> DataFrame:
        return editor_edit_counts(self.editor_identity)

    @cached_property
    def revert_events(self) -> DataFrame:
        return revert_events(self.history, block=self.block)

    @cached_property
    def revert_pair_counts(self) -> DataFrame:
        return revert_pair_counts(self.revert_events)

    @cached_property
    def mutual_revert_pairs(self) -> DataFrame:
        return stored(mutual_revert_pairs(self.revert_pair_counts, self.editor_edit_counts), "mutual-pairs")

    @cached_property
    def mutual_reverter_count(self) -> DataFrame:
        return mutual_reverter_count(self.mutual_revert_pairs)

    @cached_property
    def mutual_pairs_without_top(self) -> DataFrame:
        return mutual_pairs_without_top(self.mutual_revert_pairs)

    @cached_property
    def page_scores(self) -> DataFrame:
        return page_scores(self.mutual_revert_pairs)


def page_controversy(pages: DataFrame, history: DataFrame, block: int = BLOCK) -> DataFrame:
    """wiki, ns, page, controversy_score for every distinct page (all namespaces).

    Pages without revisions or without mutual reverts score 0.
    """
    scores = Controversy(history, block).page_scores
    all_pages = distinct_pages(pages).select("wiki", "ns", F.col("page_id").alias("page"))
    return all_pages.join(scores, ["wiki", "page"], "left").select(
        "wiki", "ns", "page", F.coalesce("controversy_score", F.lit(0)).cast("bigint").alias("controversy_score")
    )


def editor_revert_involvement(pair_counts: DataFrame, pairs: DataFrame) -> DataFrame:
    """wiki, editor, reverts_made, reverts_received, mutual_pages, mutual_partners per edition.

    ``editor`` is the identity text of ``editor_identity`` (user id or IP);
    the hidden editor ('') stands for a different person on every page, so it
    is left out.  Self reverts count as made and received.  ``mutual_pages``
    counts the pages where the editor is in a mutual pair and
    ``mutual_partners`` the (page, partner) pairs.  The three sources are
    stacked and summed in one aggregation, so an editor with a very large
    share of reverts is combined map-side rather than joined.
    """
    zero = F.lit(0).cast("bigint")
    made = pair_counts.select("wiki", F.col("reverter").alias("editor"), F.col("n").alias("made"),
                              zero.alias("received"), zero.alias("pages"), zero.alias("partners"))
    received = pair_counts.select("wiki", F.col("reverted").alias("editor"), zero.alias("made"),
                                  F.col("n").alias("received"), zero.alias("pages"), zero.alias("partners"))
    per_page = (
        pairs.select("wiki", "page", F.explode(F.array("a", "b")).alias("editor"))
        .groupBy("wiki", "editor", "page")
        .agg(F.count(F.lit(1)).alias("partners"))
        .select("wiki", "editor", zero.alias("made"), zero.alias("received"), F.lit(1).cast("bigint").alias("pages"),
                "partners")
    )
    return (
        made.unionByName(received)
        .unionByName(per_page)
        .where(F.col("editor") != "")
        .groupBy("wiki", "editor")
        .agg(
            F.sum("made").alias("reverts_made"),
            F.sum("received").alias("reverts_received"),
            F.sum("pages").alias("mutual_pages"),
            F.sum("partners").alias("mutual_partners"),
        )
    )
