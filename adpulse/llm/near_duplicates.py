"""Near-duplicate documents: an exact Jaccard join on word shingles.

The join treats small and large sets differently.

* Light sets (few shingles) enumerate subsets of the fixed size that a
  linked partner must share.  Two light sets with a common subset are
  linked, so such a group needs no comparison of pairs.
* Heavy sets put their rarest shingles on inverted lists and scan the
  lists they are on.  A linked pair always meets on some list.

The boundary between them is the set size with the lowest total cost over
the measured set sizes.

Every list first compares its members with one hub only.  Lists whose
members are then all in one group are done; only members of different groups
are still compared with each other.  A large group of near copies thus costs
about one comparison a member, and no link between groups is missed.

All sets order their shingles alike.  Where two sets first meet, everything
before that place is in one of them only, so each place has a slack, and two
sets can only be linked if their slacks sum to 0 or less.  Documents that
share a passage but little else are thus told apart without being compared.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.graph import components
from adpulse.llm.idfilter import maybe_among
from adpulse.llm.storage import passing_tables, prepare_workers, stored
from adpulse.llm.wordhash import BASE, distinct_shingles, mix

#: Largest set size for which subsets are considered at all.
MAX_LIGHT = 24
#: Work for one entry of an inverted list, in subset entries: heavy pairs are compared afterwards.
LIST_COST = 4
#: Frequent shingles that are known to all tasks, 16 bytes each.
FREQUENT = 1 << 17
#: Shingles that a task hands over at once; a larger set goes alone.
SENT_SHINGLES = 1 << 20
#: Slots of the parity sketch that rules out most pairs.  Larger sets also have a fine sketch, with a slot or more for each shingle.
PARITY_BITS = 1024
#: Times that lists are compared with a hub before their remaining pairs.
HUB_PASSES = 2


def least_overlap(a: int, b: int, percent: int) -> int:
    """Shingles that sets of these sizes share at least if they are linked."""
    return -(-percent * (a + b) // (100 + percent))


def subset_plan(n: int, percent: int) -> list[tuple[int, int, int, bool]]:
    """(smaller size, larger size, shingles left out, is the smaller) for every kind of partner."""
    plan = []
    for other in range(-(-percent * n // 100), 100 * n // percent + 1):
        a, b = min(n, other), max(n, other)
        shared = least_overlap(a, b, percent)
        if shared <= a and (a < b or shared < a):
            plan.append((a, b, n - shared, n == a))
    return plan


def light_boundary(sizes: dict[int, int], percent: int) -> int:
    """Largest light set size, with the least total cost for this histogram of sizes."""
    def cost(bound: int) -> int:
        light = sum(count * comb(n, out) for n, count in sizes.items() if n <= bound
                    for _, _, out, _ in subset_plan(n, percent))
        heavy = sum(count * (n - percent * n // 100 + 1) for n, count in sizes.items()
                    if 100 * n > percent * bound)
        return light + LIST_COST * heavy
    return min(range(MAX_LIGHT + 1), key=cost)


def subset_keys(shingles: np.ndarray, percent: int) -> tuple[list[int], list[int]]:
    """Keys of a light set's subsets: as the smaller partner, and as the larger."""
    values, keys = [int(x) for x in shingles], ([], [])
    total = sum(values)
    for a, b, out, smaller in subset_plan(len(values), percent):
        sums = [total - sum(left) for left in combinations(values, out)]
        sums = np.array([x % (1 << 64) for x in sums], np.uint64)
        keys[not smaller].extend(mix(mix(sums) + np.uint64(a * 1000 + b)).view(np.int64).tolist())
    return keys


def _survey(width: int) -> Callable:
    """Per batch: shingles found in several texts, and the numbers of small sets."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(distinct_shingles(batch.column("text"), width))
            sizes = Counter(len(s) for s in sets if 0 < len(s) <= MAX_LIGHT * 2)
            found, counts = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
            found, counts = found[counts > 1], counts[counts > 1]
            yield pa.RecordBatch.from_arrays([
                pa.array([True] * len(found) + [False] * len(sizes)),
                pa.array(np.concatenate([found.view(np.int64), np.array(list(sizes), np.int64)])),
                pa.array(np.concatenate([counts, np.array(list(sizes.values()), np.int64)]).astype(np.int64)),
            ], ["shingle", "item", "count"])
    return rows


def _entries(width: int, percent: int, boundary: int, frequent: np.ndarray, counts: np.ndarray) -> Callable:
    """Per text: set size, checksums, and its list entries.

    ``keys`` starts with ``smaller`` subset keys for larger partners, then has
    those for smaller partners, ``subsets`` in all.  Shingles follow, from rare
    to frequent, as many as a linked partner can miss and one more.
    """
    def ordered(shingles: np.ndarray) -> np.ndarray:
        keys = shingles >> np.uint64(1)
        if len(frequent):
            at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
            known = frequent[at] == shingles
            keys[known] = (np.uint64(1 << 63) | counts[at[known]] << np.uint64(32)
                           | shingles[known] & np.uint64(0xFFFFFFFF))
        return np.sort(keys)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"n": [], "sum": [], "mixed": [], "smaller": [], "subsets": [], "keys": []}
            for shingles in distinct_shingles(batch.column("text"), width):
                n = len(shingles)
                first, more = subset_keys(shingles, percent) if 0 < n <= boundary else ([], [])
                keys = np.array(first + more, np.int64)
                if n and 100 * n > percent * boundary:
                    look_up = n - -(-percent * n // 100) + 1
                    keys = np.concatenate([keys, ordered(shingles)[:look_up].view(np.int64)])
                out["n"].append(n)
                out["sum"].append(int(shingles.sum().view(np.int64)) if n else 0)
                out["mixed"].append(int(mix(shingles * np.uint64(BASE)).sum().view(np.int64)) if n else 0)
                out["smaller"].append(len(first))
                out["subsets"].append(len(first) + len(more))
                out["keys"].append(keys)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(v, pa.list_(pa.int64()) if k == "keys" else pa.int64())
                                       for k, v in out.items())], ["id", *out])
    return rows


def _sets(width: int) -> Callable:
    """All shingles of each text."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, ends = [], [0]
            for row, shingles in enumerate(distinct_shingles(batch.column("text"), width), 1):
                sets.append(shingles.view(np.int64))
                ends.append(ends[-1] + len(shingles))
                if ends[-1] >= SENT_SHINGLES or row == len(batch):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").slice(row - len(sets), len(sets)),
                         pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets)))],
                        ["id", "shingles"])
                    sets, ends = [], [0]
    return rows


def _parities(width: int) -> Callable:
    """Per text: set size, and for each slot of its sketches whether it holds an odd number of shingles."""
    def sketch(shingles: np.ndarray, bits: int) -> np.ndarray:
        slots = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits)
        return np.packbits((slots & 1).astype(bool)).view(np.int64)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, coarse, fine = [], [], []
            for shingles in distinct_shingles(batch.column("text"), width):
                sizes.append(len(shingles))
                coarse.append(sketch(shingles, PARITY_BITS))
                bits = 1 << len(shingles).bit_length()
                fine.append(sketch(shingles, bits) if bits > PARITY_BITS else coarse[-1])
            lists = [pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, x)]).astype(np.int32)),
                                              pa.array(np.concatenate([*x, np.zeros(0, np.int64)]))) for x in (coarse, fine)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), *lists], ["id", "n", "parity", "fine"])
    return rows


def _both(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Add what ``rows`` has of either document, as structs x and y."""
    of = F.struct(*(c for c in rows.columns if c != "id"))
    return (pairs.join(rows.select(F.col("id").alias("a"), of.alias("x")), "a")
            .join(rows.select(F.col("id").alias("b"), of.alias("y")), "b"))


def _plausible(x: str, y: str, n: str, m: str, percent: int) -> Column:
    """Whether sets with parity sketches x and y and sizes n and m may be linked.

    Slots with different parity hold at least one shingle that only one set
    has.  A sketch of twice the slots is folded first; sketches of other sizes
    rule out nothing.
    """
    def folded(a: str, b: str) -> Column:
        half = (F.size(a) / 2).cast("int")
        return F.when(F.size(a) > F.size(b), F.zip_with(
            F.slice(a, F.lit(1), half), F.slice(a, half + 1, half), lambda u, v: u.bitwiseXOR(v))).otherwise(F.col(a))

    different = F.aggregate(F.zip_with(folded(x, y), folded(y, x), lambda a, b: F.bit_count(a.bitwiseXOR(b))),
                            F.lit(0), lambda total, n: total + n)
    return F.coalesce(different * (100 + percent) <= (F.col(n) + F.col(m)) * (100 - percent), F.lit(True))


def _linked(pairs: DataFrame, docs: DataFrame, percent: int, width: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    sets = maybe_among(docs, ids, "id")[0].mapInArrow(_sets(width), "id long, shingles array<long>")
    both = _both(pairs, stored(sets, "shingles")).withColumn(
        "common", F.size(F.array_intersect("x.shingles", "y.shingles")))
    return both.where(F.col("common") * 100 >= (F.size("x.shingles") + F.size("y.shingles") - F.col("common")) * percent
                      ).select("a", "b")


def _groups(docs: DataFrame, percent: int, width: int) -> DataFrame:
    """Set size and component of every document (id, text)."""
    survey = stored(docs.select("text").mapInArrow(_survey(width), "shingle boolean, item long, count long")
                    .groupBy("shingle", "item").agg(F.sum("count").alias("count")), "survey")
    sizes = {r["item"]: r["count"] for r in survey.where("not shingle").collect()}
    known = survey.where("shingle").orderBy(F.desc("count"), "item").limit(FREQUENT).select("item", "count").toPandas()
    frequent = known["item"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(frequent)
    counts = np.minimum(known["count"].to_numpy(np.int64), (1 << 31) - 1).astype(np.uint64)
    sets = stored(docs.mapInArrow(
        _entries(width, percent, light_boundary(sizes, percent), frequent[order], counts[order]),
        "id long, n long, sum long, mixed long, smaller long, subsets long, keys array<long>"), "sets")

    # Equal sets are one class, named by its smallest id; only that one is compared.
    same = ["n", "sum", "mixed"]
    classes = stored(sets.where("n > 0 AND id IS NOT NULL").groupBy(*same).agg(F.min("id").alias("head")), "classes")
    copies = sets.select("id", *same).join(classes, same).where("id != head").select("id")
    doubtful, heads = maybe_among(sets.where("n > 0 AND id IS NOT NULL"), copies, "id")
    heads = heads.unionByName(doubtful.join(classes.select(F.col("head").alias("id"), *same), ["id", *same], "left_semi"))
    slack = F.expr(f"""CASE WHEN pos < smaller THEN -1 WHEN pos < subsets THEN 1
        ELSE {100 + percent} * (pos - subsets) - {100 - percent} * n END""")
    entries = (heads.select("id", "n", "smaller", "subsets", F.posexplode("keys").alias("pos", "key"))
               .select("id", "n", "key", slack.alias("slack")))
    shared = entries.groupBy("key").agg(F.count("*").alias("members"), F.min("slack").alias("least"))
    lists = stored(entries.join(shared.where("members > 1 AND least <= 0").select("key", "least"), "key")
                   .where("slack + least <= 0").drop("least"), "lists")
    parities = stored(maybe_among(docs, lists.select("id"), "id")[0].mapInArrow(
        _parities(width), "id long, n long, parity array<long>, fine array<long>"), "parities")

    near = f"component != to AND slack + room <= 0 AND 100 * least(n, m) >= {percent} * greatest(n, m)"
    groups = docs.sparkSession.createDataFrame([], "id long, component long")
    open_lists = lists.withColumn("component", F.col("id"))
    for turn in range(HUB_PASSES + 1):
        other = [F.col("id").alias("b"), F.col("n").alias("m"), F.col("slack").alias("room"), F.col("component").alias("to")]
        offers = open_lists.where("slack <= 0")
        if turn < HUB_PASSES:
            # First one hub for all lists, with little before the shared part, so that most others can be linked to it.
            # Then every list draws its own, so that a set meets as many hubs as it has open lists.
            before, draw = (F.col("slack") / F.col("n"), ["id"]) if turn == 0 else (F.lit(0.0), ["id", "key"])
            hub = F.min(F.struct(before.alias("before"), F.xxhash64(*draw).alias("draw"), *other))
            pairs = open_lists.join(offers.groupBy("key").agg(hub.alias("hub")).select("key", "hub.*"), "key").where(near)
        else:
            open_lists, offers = (rows.join(parities.select("id", "parity"), "id") for rows in (open_lists, offers))
            pairs = open_lists.join(offers.select("key", *other, F.col("parity").alias("odd")), "key").where(
                F.expr(f"n >= m AND {near}") & _plausible("parity", "odd", "n", "m", percent))
        pairs = pairs.select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")).distinct()
        pairs = stored(_both(pairs, parities.select("id", "n", "fine")).where(
            _plausible("x.fine", "y.fine", "x.n", "y.n", percent)).select("a", "b"), "pairs")
        if pairs.isEmpty():
            continue
        links = stored(_linked(pairs, docs, percent, width), "links")
        if links.isEmpty():
            continue
        # Groups found before stand for the links that made them.
        groups = components(groups.union(links).toDF("a", "b")).withColumnRenamed("node", "id")
        if turn < HUB_PASSES:
            labelled = (lists.join(groups, "id", "left")
                        .withColumn("component", F.coalesce("component", "id")))
            mixed = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
            open_lists = stored(labelled.join(mixed.where("low < high").select("key"), "key"), "open")

    named = classes.join(groups.select(F.col("id").alias("head"), "component"), "head", "left").select(
        *same, F.coalesce("component", "head").alias("component_id"))
    return stored(sets.select("id", *same).join(named, same, "left").select(
        "id", F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")), "groups", keep=True)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 80, width: int = 5) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: the id, ``n_shingles`` (size of its set)
    and ``component_id`` (smallest id reachable over links, itself included).
    Words are split at ASCII white space, with A-Z in lower case.  A text of
    fewer than ``width`` words is one shingle.  Null texts and texts without
    words have an empty set and link with nothing.  Rows with a null id are
    returned with their size and a null component.  Rows that share an id are
    one document that links as either.  Ids are integers; other columns are
    ignored.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    with passing_tables(docs.sparkSession):
        return _groups(docs, percent, width).withColumnRenamed("id", id_col)


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            percent: int = 80, width: int = 5) -> DataFrame:
    """Keep one document of each group, the one with the smallest id, with all its columns.

    Texts without words and rows with a null id stay.  Of rows that share id
    and text, all stay or go together.
    """
    groups = near_duplicates(docs, id_col, text_col, percent, width)
    copies = stored(groups.where(F.col("component_id") != F.col(id_col)).select(id_col), "copies")
    doubtful, certain = maybe_among(docs, copies, id_col)
    return certain.unionByName(doubtful.join(copies, id_col, "left_anti"))
