"""Exact Jaccard join of texts on word shingles, through a token-group matrix.

Every distinct shingle set belongs to one group.  Of the sets that share
their least shingle hash, under one of two orders, or a rare token, one is the
pivot.  Each set is first compared with the pivot that it shares most with; all
that are linked through such comparisons form a group, whose members need no
comparison with one another.  Other sets join the group of their pivot.
A text visits a group only if they share one of the text's rarest tokens, few
enough that every partner must have one of them, and the sizes allow a link.
The matrix marks each group's tokens in bitmaps: tokens of the visitor whose
bits are unset can't be shared, which bounds the overlap.  Only where the bound
reaches what a link needs are whole texts fetched and the group opened;
there the overlap with the exact union is tested, then that with each member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.llm import bloom
from railyard.llm.components import connected_components
from railyard.llm.shingles import set_id, shingle_set
from railyard.llm.tables import table
from railyard.session import cut_lineage, drop_table

#: Most tokens whose frequency is kept for ordering; the order affects speed only.
FREQUENT_TOKENS = 1 << 20
#: Texts compared with one another in one task.
BLOCK = 512
#: Sets handed to a task's function at once; whole blocks, so up to a block more.
ROWS_AT_ONCE = 2048
_TOKENS_AT_ONCE = 1 << 21
#: Tokens in one matrix of sets and tokens; those that one in so many members has are counted by matrices.
_COLUMNS, _CROWDED = 1024, 32


def linked(shared, size_a, size_b, percent: int):
    """True where two sets' Jaccard similarity is at least ``percent`` per cent; for numbers, arrays and columns."""
    return shared * (100 + percent) >= percent * (size_a + size_b)


def prefix_length(n: int, percent: int) -> int:
    """So many of a set's ``n`` tokens, first in any common order, meet those of every linked set."""
    return n - -(-percent * n // 100) + 1


def _frequent_tokens(texts: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent tokens, sorted, and their approximate document counts.

    Every task counts tokens over a few thousand texts at a time and reports
    those in at least three of them.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush():
            tokens, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= 3
            return pa.RecordBatch.from_arrays([pa.array(tokens[often].view(np.int64)), pa.array(counts[often])], ["token", "n"])

        for batch in batches:
            for text in batch.column(0):
                held.append(shingle_set(text.as_py(), k))
                size += len(held[-1])
                if size >= _TOKENS_AT_ONCE:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    counts = cut_lineage(texts.select("text").mapInArrow(counted, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")))
    level = F.floor(F.log2("n")).cast("int")
    least, total = 64, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > FREQUENT_TOKENS:
            break
        least = row["level"]
    found = counts.where(level >= least).toPandas()
    drop_table(counts)
    tokens = found["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], found["n"].to_numpy(np.int64)[order]


def _signatures(texts: DataFrame, k: int, percent: int) -> DataFrame:
    """``id, n_shingles, set_id, least, prefix, bits`` per text.

    ``least`` holds the set's least shingle hashes under two orders.
    ``prefix`` holds the set's rarest tokens and ``bits`` its bitmap, for the
    first text of each set in a partition; null for its copies there.
    """
    common = texts.sparkSession.sparkContext.broadcast(_frequent_tokens(texts, k))

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, counts = common.value
        seen: set[int] = set()
        for batch in batches:
            sizes, ids, leasts, prefixes, bits = [], [], [], [], []
            for text in batch.column(1):
                own = shingle_set(text.as_py(), k)
                sizes.append(len(own))
                if not len(own):
                    ids.append(None), leasts.append(None), prefixes.append(None), bits.append(None)
                    continue
                ids.append(key := set_id(own))
                other = own * np.uint64(0xD6E8FEB86659FD93)
                leasts.append(np.array([own[0], other.min()]).view(np.int64))
                if key in seen:
                    prefixes.append(None), bits.append(None)
                    continue
                seen.add(key)
                bits.append(bitmap(own).tobytes())
                often = np.zeros(len(own), np.int64)
                if len(tokens):
                    at = np.minimum(np.searchsorted(tokens, own), len(tokens) - 1)
                    often = np.where(tokens[at] == own, counts[at], 0)
                first = np.argsort(often, kind="stable")[: prefix_length(len(own), percent)]
                prefixes.append(own[first].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(leasts, pa.list_(pa.int64())), pa.array(prefixes, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
                ["id", "n_shingles", "set_id", "least", "prefix", "bits"],
            )

    return texts.select("id", "text").mapInArrow(signed, "id long, n_shingles long, set_id long, least array<long>, prefix array<long>, bits binary")


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` two or more different sets have, with the least of these sets' ids as ``pivot``."""
    same = Window.partitionBy(key)
    found = rows.select("*", F.min("set_id").over(same).alias("pivot"), F.max("set_id").over(same).alias("last"))
    return found.where("pivot < last").drop("last").distinct()


def _of_like_size(rows: DataFrame, key: str, percent: int) -> DataFrame:
    """The rows whose ``key`` another row of a size ``n`` that allows a link has; ``n`` is dropped.

    In order of size, a key's rows fall into runs, and a step between two runs
    is too large for any link across it.  Each run gets a ``key`` of its own.
    """
    by_size = Window.partitionBy(key).orderBy("n")

    def apart(smaller, larger):
        return F.coalesce(smaller * 100 < larger * percent, F.lit(True))

    steps = rows.select("*", apart(F.lag("n").over(by_size), F.col("n")).alias("first"), apart(F.col("n"), F.lead("n").over(by_size)).alias("last"))
    runs = steps.where("not (first and last)").withColumn("run", F.count_if("first").over(by_size))
    return runs.withColumn(key, F.xxhash64(key, "run")).drop("n", "first", "last", "run")


def _hits(signatures: DataFrame, percent: int = 0) -> DataFrame:
    """``set_id, rank, token, pivot``: the rare tokens that sets have in common; with ``percent``, sets of like size."""
    sets = signatures.where("prefix is not null")
    if not percent:
        return _shared(sets.select("set_id", F.posexplode("prefix").alias("rank", "token")), "token")
    rows = sets.select("set_id", F.col("n_shingles").alias("n"), F.posexplode("prefix").alias("rank", "token"))
    return _shared(_of_like_size(rows, "token", percent), "token")


def _pivot_visits(signatures: DataFrame, hits: DataFrame | None = None) -> DataFrame:
    """Visits in which sets meet their pivot, a group's only member.

    All sets with the same least hash or rare token have one of them as pivot.
    Of its pivots, a set meets the one that it shares most of these with, so
    it is compared once, however many copies there are.  Copies that are
    linked here need not meet one another afterwards.
    """
    least = signatures.where("prefix is not null").select("set_id", F.explode("least").alias("hash"))
    both = (_hits(signatures) if hits is None else hits).select("pivot", "set_id").unionAll(_shared(least, "hash").select("pivot", "set_id"))
    shared = both.where("pivot <> set_id").groupBy("pivot", "set_id").agg(F.count("*").alias("n"))
    closest = cut_lineage(shared.groupBy("set_id").agg(F.max_by("pivot", F.struct("n", "pivot")).alias("group")))
    pivots = closest.select("group", F.col("group").alias("set_id"), F.lit(True).alias("member"), F.lit(False).alias("visitor")).distinct()
    return _crowded(pivots.unionAll(closest.select("group", "set_id", F.lit(False), F.lit(True))))


def _homes(signatures: DataFrame, met: DataFrame, joined: DataFrame) -> DataFrame:
    """``set_id, home, alone, n``: the group that each set belongs to.

    Linked sets' home is their component.  A set without links lives with the
    pivot that it met, so that a crowd of similar sets makes few groups, not
    one for each set.
    """
    closest = met.where("visitor").join(joined, F.col("group") == F.col("node"), "left").select("set_id", F.coalesce("component", "group").alias("near"))
    sizes = signatures.where("prefix is not null").select("set_id", F.col("n_shingles").alias("n")).distinct()
    sizes = sizes.join(closest, "set_id", "left").join(joined, F.col("set_id") == F.col("node"), "left")
    return sizes.select("set_id", F.coalesce("component", "near", "set_id").alias("home"), F.col("component").isNull().alias("alone"), "n")


def _visits(hits: DataFrame, homes: DataFrame, percent: int) -> DataFrame:
    """``group, set_id, member, visitor``: which sets meet in which groups, for groups where two or more do.

    Visitors are compared with members.  Sets that are linked already are no
    visitors at home.
    """
    # A linked pair's first common token leaves each set as many tokens, itself included, as the two must share.
    sized = hits.drop("pivot").join(homes, "set_id").withColumn("rest", F.col("n") - F.col("rank"))
    # Tokens that only one component has can bring no new link.
    same = Window.partitionBy("token")
    sized = sized.select("*", F.min("home").over(same).alias("first"), F.max("home").over(same).alias("last"), F.max("alone").over(same).alias("open"))
    sized = cut_lineage(sized.where("first < last or open").drop("first", "last", "open"))
    matrix = sized.groupBy("token", F.col("home").alias("group")).agg(F.min("n").alias("least"), F.max("n").alias("most"), F.max("rest").alias("most_rest"))
    fits = (F.col("most") * 100 >= F.col("n") * percent) & linked(F.least("rest", "most_rest"), F.col("n"), F.col("least"), percent)
    # A pair in two groups meets in the lower-numbered one; a member is always at home.
    at_home = F.col("group") == F.col("home")
    visits = sized.join(matrix, "token").where(at_home | fits & (F.col("group") < F.col("home")))
    visits = cut_lineage(visits.select("group", "set_id", at_home.alias("member"), (~at_home | F.col("alone")).alias("visitor")).distinct())
    drop_table(sized)
    return _crowded(visits)


def _crowded(visits: DataFrame) -> DataFrame:
    """Visits of groups where a visitor meets another set, with the numbers of members and visitors."""
    numbers = visits.groupBy("group").agg(F.count("*").alias("n_sets"), F.count_if("member").alias("n_members"), F.count_if("visitor").alias("n_visitors"))
    return visits.join(numbers.where("n_sets > 1 and n_members > 0 and n_visitors > 0").drop("n_sets"), "group")


def _blocks(visits: DataFrame) -> DataFrame:
    """``visits`` dealt to blocks ``group, i, j``, in which members of part ``i`` meet visitors of part ``j``.

    A part has up to about ``BLOCK`` sets, and each set goes to the blocks of
    its part.
    """

    def parts(role: str, n: str):
        count = F.ceil(F.col(n) / BLOCK).cast("int")
        return count, F.when(F.col(role), F.pmod(F.xxhash64("set_id"), count).cast("int"))

    rows, row = parts("member", "n_members")
    columns, column = parts("visitor", "n_visitors")
    own = visits.select("group", "set_id", row.alias("row"), column.alias("column"), rows.alias("rows"), columns.alias("columns"))
    nowhere = F.array().cast("array<struct<i:int,j:int>>")
    as_member = F.when(F.col("row").isNotNull(), F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda j: F.struct(F.col("row").alias("i"), j.alias("j")))).otherwise(nowhere)
    as_visitor = F.when(F.col("column").isNotNull(), F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda i: F.struct(i.alias("i"), F.col("column").alias("j")))).otherwise(nowhere)
    return own.withColumn("place", F.explode(F.array_union(as_member, as_visitor))).select("group", "set_id", "row", "column", "place.i", "place.j")


def _in_tasks(visits: DataFrame, columns: DataFrame, work, schema: str) -> DataFrame:
    """Run ``work`` on all blocks of ``visits`` joined with each set's ``columns``.

    A task's call gets many whole blocks, about ``ROWS_AT_ONCE`` rows, because
    most blocks hold a few sets only.  ``work`` gets those rows and, for each
    block, the positions of its members and of its visitors.
    """
    n_buckets = 1 + visits.count() // ROWS_AT_ONCE
    held = _blocks(visits).withColumn("bucket", F.pmod(F.xxhash64("group", "i", "j"), F.lit(n_buckets))).join(columns, "set_id")

    def unpacked(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows[["group", "i", "j"]].to_numpy(np.int64)
        order = np.lexsort(keys.T)
        edges = np.flatnonzero(np.any(np.diff(keys[order], axis=0), axis=1)) + 1
        # Null for sets that are no members, or no visitors, of the group.
        member, visitor = rows["row"].to_numpy(float) == keys[:, 1], rows["column"].to_numpy(float) == keys[:, 2]
        blocks = ((at[member[at]], at[visitor[at]]) for at in np.split(order, edges))
        return work(rows, [(m, v) for m, v in blocks if len(m) and len(v) and (len(m) + len(v) > 2 or m[0] != v[0])])

    # A stated number of partitions keeps small but slow work spread.
    return held.repartition(n_buckets, "bucket").groupBy("bucket").applyInPandas(unpacked, schema)


def bitmap(tokens: np.ndarray) -> np.ndarray:
    """A bit for each token's hash, in 64-bit words; four to eight bits of room per token, so unrelated sets differ clearly."""
    n_bits = max(64, 1 << (4 * len(tokens) - 1).bit_length())
    bits = np.zeros(n_bits, np.uint8)
    bits[(tokens >> np.uint64(20)) & np.uint64(n_bits - 1)] = 1
    return np.packbits(bits, bitorder="little").view(np.uint64)


def _folded(bits: np.ndarray, words: int) -> np.ndarray:
    """Bitmaps, one in each row, brought to a smaller number of words."""
    return np.bitwise_or.reduce(bits.reshape(len(bits), -1, words), axis=1)


def may_link(members: list[np.ndarray], visitors: list[np.ndarray], member_sizes: np.ndarray, visitor_sizes: np.ndarray, percent: int) -> np.ndarray:
    """A matrix of visitors and members: false where their bitmaps rule a link out."""
    possible = np.zeros((len(visitors), len(members)), bool)
    widths = np.array([len(m) for m in members])
    for width in np.unique(widths):
        at = np.flatnonzero(widths == width)
        own = np.stack([members[x] for x in at])
        union = np.bitwise_or.reduce(own, axis=0)
        sizes = member_sizes[at]
        narrow: dict[int, np.ndarray] = {}
        for v, bits in enumerate(visitors):
            common = min(len(bits), width)
            bits = _folded(bits[None], common)[0]
            absent = int(np.bitwise_count(bits & ~_folded(union[None], common)[0]).sum())
            if linked(visitor_sizes[v] - absent, sizes.min(), visitor_sizes[v], percent):
                if common not in narrow:
                    narrow[common] = _folded(own, common)
                absent = np.bitwise_count(bits & ~narrow[common]).sum(axis=1, dtype=np.int64)
                missed = np.bitwise_count(narrow[common] & ~bits).sum(axis=1, dtype=np.int64)
                shared = np.minimum(visitor_sizes[v] - absent, sizes - missed)
                possible[v, at] = linked(shared, sizes, visitor_sizes[v], percent)
    return possible


def _qualified(visits: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """The visits that may bring a link, by the groups' bitmaps."""
    marks = signatures.where("bits is not null").groupBy("set_id").agg(F.first("n_shingles").alias("n"), F.first("bits").alias("bits"))

    def bounded(rows: pd.DataFrame, blocks: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        member, visitor = np.zeros(len(rows), bool), np.zeros(len(rows), bool)
        bits = [np.frombuffer(b, np.uint64) for b in rows["bits"]]
        sizes, ids = rows["n"].to_numpy(), rows["set_id"].to_numpy()
        for members, visitors in blocks:
            possible = may_link([bits[x] for x in members], [bits[x] for x in visitors], sizes[members], sizes[visitors], percent)
            possible &= ids[visitors][:, None] != ids[members][None]
            visitor[visitors[possible.any(axis=1)]] = True
            member[members[possible.any(axis=0)]] = True
        found = rows.assign(member=member, visitor=visitor)
        return found.loc[member | visitor, ["group", "set_id", "member", "visitor"]]

    found = _in_tasks(visits, marks, bounded, "group long, set_id long, member boolean, visitor boolean")
    return _crowded(cut_lineage(found.groupBy("group", "set_id").agg(F.max("member").alias("member"), F.max("visitor").alias("visitor"))))


def _set_texts(texts: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    """``set_id, text``: a text for each of the wanted sets and few others.

    Texts take a fraction of the room that their shingles' hashes need.
    """
    n_blocks = bloom.blocks_for(wanted.count())
    listed = texts.sparkSession.sparkContext.broadcast(bloom.LocalFilter(bloom.build(wanted, "set_id", n_blocks), n_blocks))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            ids, found = [], []
            for text in batch.column(0).to_pylist():
                own = shingle_set(text, k)
                key = set_id(own)
                if len(own) and key not in seen and key in listed.value:
                    seen.add(key)
                    ids.append(key), found.append(text)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], ["set_id", "text"])

    found = texts.select("text").mapInArrow(chosen, "set_id long, text binary")
    return found.groupBy("set_id").agg(F.first("text").alias("text"))


def _crowd_counts(members: tuple[np.ndarray, np.ndarray], visitors: tuple[np.ndarray, np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """A matrix of how many tokens each visitor shares with each member, from the numbers of tokens and of their owners."""
    shared = np.zeros(shape, np.float32)
    for start in range(0, int(members[0].max(initial=-1)) + 1, _COLUMNS):
        held = []
        for (tokens, owners), n in ((visitors, shape[0]), (members, shape[1])):
            at = (tokens >= start) & (tokens < start + _COLUMNS)
            held.append(np.zeros((n, _COLUMNS), np.float32))
            held[-1][owners[at], tokens[at] - start] = 1
        shared += held[0] @ held[1].T
    return shared.astype(np.int64)


def open_group(members: list[np.ndarray], visitors: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Positions (visitor, member) of linked sets, as links that join all that the group's links join."""
    sizes = np.array([len(m) for m in members])
    owners = np.repeat(np.arange(len(members)), sizes)
    tokens = np.concatenate(members)
    order = np.argsort(tokens, kind="stable")
    tokens, owners = tokens[order], owners[order]
    union, starts = np.unique(tokens, return_index=True)
    ends = np.append(starts[1:], len(tokens))
    joined = np.arange(len(members))
    found = []
    for own in visitors:
        at = np.minimum(np.searchsorted(union, own), len(union) - 1)
        found.append(at[union[at] == own])
    # Tokens that many members have are counted for all visitors at once.
    crowded = (ends - starts) * _CROWDED > len(members) if len(members) * len(visitors) >= _COLUMNS else np.zeros(len(union), bool)
    if crowded.any():
        number = np.cumsum(crowded) - 1
        columns, rows = np.repeat(np.arange(len(union)), ends - starts), np.concatenate(found)
        guests = np.repeat(np.arange(len(visitors)), [len(at) for at in found])
        often, wanted = crowded[columns], crowded[rows]
        counts = _crowd_counts((number[columns[often]], owners[often]), (number[rows[wanted]], guests[wanted]), (len(visitors), len(members)))
    for v, (own, at) in enumerate(zip(visitors, found)):
        if not linked(len(at), sizes.min(), len(own), percent):
            continue
        single = at[~crowded[at]]
        shared = np.bincount(np.concatenate([owners[:0], *(owners[a:b] for a, b in zip(starts[single], ends[single]))]), minlength=len(members))
        if crowded.any():
            shared = shared + counts[v]
        partners = np.flatnonzero(linked(shared, sizes, len(own), percent))
        if not len(partners):
            continue
        # One link for each cluster of members that this visitor reaches.
        clusters, first = np.unique(joined[partners], return_index=True)
        yield from ((v, int(partners[i])) for i in first)
        joined[np.isin(joined, clusters)] = clusters[0]


def _links(visits: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """``a, b``: linked set ids, enough of them to join every component."""

    def compared(rows: pd.DataFrame, blocks: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        ids = rows["set_id"].to_numpy()
        sets = {i: shingle_set(text, k) for i, text in dict(zip(ids, rows["text"])).items()}
        tokens = [sets[i] for i in ids]
        pairs = [
            (ids[visitors[v]], ids[members[m]])
            for members, visitors in blocks
            for v, m in open_group([tokens[x] for x in members], [tokens[x] for x in visitors], percent)
        ]
        return pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

    return _in_tasks(visits, texts, compared, "a long, b long").where("a <> b")


def jaccard_groups(docs: DataFrame, k: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two texts are linked when the Jaccard similarity of their ``k``-word
    shingle sets is at least ``percent`` per cent; ``component_id`` is the
    least id reachable over links.  Every link counts, whatever the group's
    size.  Null and blank texts have no shingles and stay alone.  Rows with a
    null id take part, and have a null component if no row with an id is
    linked to them.  Repeated ids and rows are kept.  Other columns are not read.

    Set ids are 64-bit digests: among ten billion different texts, about three
    pairs would be taken as equal.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    marked = cut_lineage(_signatures(texts, k, percent))

    def compared(visits: DataFrame) -> DataFrame:
        visits = _qualified(visits, marked, percent)
        return cut_lineage(_links(visits, _set_texts(texts, visits.select("set_id").distinct(), k), k, percent))

    hits = cut_lineage(_hits(marked, percent))
    met = _pivot_visits(marked, hits)
    near = compared(met)
    joined = connected_components(near)
    joined = joined.unionAll(joined.select("component", "component").distinct())
    links = compared(_visits(hits, _homes(marked, met, joined), percent))
    drop_table(hits)
    found = connected_components(near.unionAll(links))
    signatures = cut_lineage(marked.select("id", "n_shingles", "set_id"))
    drop_table(marked)
    least = signatures.where("set_id is not null").groupBy("set_id").agg(F.min("id").alias("id"))
    owners = least.join(found, F.col("set_id") == F.col("node"), "left").select("set_id", "id", F.coalesce("component", "set_id").alias("component"))
    named = owners.groupBy("component").agg(F.min("id").alias("component_id"))
    classes = owners.join(named, "component").select("set_id", "component_id")
    return signatures.join(classes, "set_id", "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def near_copies(spark, sf_dir: str) -> DataFrame:
    """Groups of nearly equal documents: 3-word shingles, 90 per cent alike or more."""
    return jaccard_groups(table(spark, sf_dir, "documents"), k=3, percent=90)


def keep_one_of_each(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the least id.

    Rows without an id are kept.  Of rows that repeat an id, all stay or go.
    """
    groups = jaccard_groups(docs, k, percent)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")
