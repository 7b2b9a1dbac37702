"""Near duplicates: documents whose five-word shingles, counted as often as they occur, are at least 80 % the same.

BagMinHash signatures agree in each place with the probability of the weighted Jaccard similarity. Texts that agree in
some band of places are candidates for each other. Candidates are compared shingle by shingle, large sets of them block
against block, and only verified links join groups. Only links between two groups are kept, so copies are never spelled
out as pairs.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelmetrics.llm.components import connected_components
from reelmetrics.llm.rows import WordHashes, as_signed, map_columns, mix, shingles
from reelmetrics.session import stored

BANDS, ROWS = 24, 5  # at 80 % similarity, one pair in 14,000 agrees in no band
_PLACES = BANDS * ROWS
_BATCH_SHINGLES = 200_000
BLOCK_SHINGLES = 300_000  # of candidates that are compared with as many others in one task
_ROUND, _PLACE, _WEIGHT = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD1B54A32D192ED03, 0x8CB92BA72F3D8DD7))


def _uniform(codes: np.ndarray) -> np.ndarray:
    return ((mix(codes) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def bag_min_hashes(bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Signatures of multisets, given as distinct hashes and their counts: a row of ``_PLACES`` values each.

    Each shingle throws points at random times and weights, onto random places; the first point on a place below the
    shingle's own weight counts. The weight axis is cut at powers of two, and each cut is a Poisson process of its own,
    so large weights cost little more than small ones. A shingle stops once all places have earlier points.
    """
    owner, codes, low, width, weight = [], [], [], [], []
    for number, (hashes, counts) in enumerate(bags):
        level, bottom = 0, 0
        while len(hashes):
            span = max(1, bottom)
            for values, value in ((owner, number), (low, bottom), (width, span)):
                values.append(np.full(len(hashes), value, np.float64))
            codes.append(mix(hashes + np.array([level], np.uint64) * _WEIGHT))
            weight.append(counts.astype(np.float64))
            level, bottom = level + 1, bottom + span
            hashes, counts = hashes[counts > bottom], counts[counts > bottom]
    first = np.full((len(bags), _PLACES), np.inf)
    if not codes:
        return first
    owner, codes, low, width, weight = (np.concatenate(x) for x in (owner, codes, low, width, weight))
    owner, time = owner.astype(np.int64), np.zeros(len(codes))
    while len(codes):
        codes = codes + _ROUND
        time = time - np.log(_uniform(codes)) / width
        place = (mix(codes ^ _PLACE) % np.uint64(_PLACES)).astype(np.int64)
        counts = (width == 1) | (low + width * _uniform(codes ^ _WEIGHT) < weight)
        np.minimum.at(first.reshape(-1), (owner * _PLACES + place)[counts], time[counts])
        going = time < first.max(axis=1)[owner]
        owner, codes, low, width, weight, time = (x[going] for x in (owner, codes, low, width, weight, time))
    return first


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """A key for each band of each signature; equal keys mean equal places of the same band."""
    places = signatures.view(np.uint64).reshape(len(signatures), BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64) * _PLACE + np.zeros((len(signatures), 1), np.uint64)
    for row in range(ROWS):
        keys = mix(keys * _ROUND + places[:, :, row])
    return keys


def _signed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(id, digest, size, bands) of each row; size counts shingles, and texts without words have no bands."""
    def sign(rows):
        hashes, batch, bags, total = WordHashes(), [], [], 0

        def done():
            keys = band_keys(bag_min_hashes(bags))
            for (key, digest, size), bands in zip(batch, keys, strict=True):
                yield key, digest, size, as_signed(bands) if size else []

        for key, digest, text in rows:
            found = shingles(text, hashes)
            bags.append(np.unique(found, return_counts=True))
            batch.append((key, digest, len(found)))
            total += len(found)
            if total >= _BATCH_SHINGLES:
                yield from done()
                batch, bags, total = [], [], 0
        if batch:
            yield from done()

    schema = T.StructType([T.StructField("id", docs.schema[id_column].dataType), T.StructField("digest", T.BinaryType()),
                           T.StructField("size", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType()))])
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.unhex(F.md5(text.cast("binary"))).alias("digest"), text.alias("text"))
    return map_columns(rows, ["id", "digest", "text"], schema, sign)


def _elements(text: str, hashes: WordHashes) -> np.ndarray:
    """Hashes of shingles, each further occurrence being an element of its own."""
    found = np.sort(shingles(text, hashes))
    starts = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1])))
    occurrence = np.arange(len(found)) - np.repeat(starts, np.diff(np.append(starts, len(found))))
    return mix(found + occurrence.astype(np.uint64) * _WEIGHT) if len(found) else found


def joining_links(left: list[tuple], right: list[tuple], least: float) -> list[tuple]:
    """Links (a, b) between members of ``left`` and of ``right`` whose similarity reaches ``least``.

    Members are (node, group, elements). Members of one group hang together already, so links within it are left out, as
    are those between groups that an earlier link has joined.
    """
    sizes = np.array([len(e) for *_, e in left + right])
    _, codes, counts = np.unique(np.concatenate([e for *_, e in left + right]), return_inverse=True, return_counts=True)
    ends = np.cumsum(sizes)
    theirs = codes[ends[len(left) - 1]:]
    owner, shared = np.repeat(np.arange(len(right)), sizes[len(left):]), counts[theirs] > 1
    owner, theirs = owner[shared], theirs[shared]
    group = np.unique([g for _, g, _ in left + right], return_inverse=True)[1]
    links, mark = [], np.zeros(len(counts), bool)
    for one, (node, *_) in enumerate(left):
        own = codes[ends[one] - sizes[one]:ends[one]]
        mark[own] = True
        both = np.bincount(owner[mark[theirs]], minlength=len(right))
        mark[own] = False
        near = np.flatnonzero((both >= least * (sizes[len(left):] + sizes[one] - both) - 1e-9) & (both > 0))
        for other in near:
            if group[len(left) + other] != group[one]:
                group[group == group[len(left) + other]] = group[one]
                links.append((node, right[other][0]))
    return links


def _similar(docs: DataFrame, texts: DataFrame, members: DataFrame, least: float) -> DataFrame:
    """Links (a, b) found when the asking members (set, node, group, asks) of each set are compared with all its members.

    Large sets are cut into blocks of askers and blocks of members; each two of them meet in a task of their own.
    """
    sized = members.join(texts.select("node", "id", "digest", "size"), "node")
    blocks = lambda size: F.ceil(F.greatest(F.sum(size), F.lit(1)) / BLOCK_SHINGLES).cast("int")
    cut_up = sized.groupBy("set").agg(blocks(F.when(F.col("asks"), F.col("size")).otherwise(0)).alias("rows"), blocks("size").alias("columns"))
    own = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    placed = sized.join(cut_up, "set").withColumn("row", F.when(F.col("asks"), own("rows"))).withColumn("column", own("columns"))
    cells = lambda count, cell: F.transform(F.sequence(F.lit(0), F.col(count) - 1), cell)
    as_member = cells("rows", lambda i: F.struct(i.alias("i"), F.col("column").alias("j")))
    as_asker = F.when(F.col("asks"), cells("columns", lambda j: F.struct(F.col("row").alias("i"), j.alias("j"))))
    meeting = placed.select("id", "digest", "set", "node", "group", "row", "column",
                            F.array_union(as_member, F.coalesce(as_asker, F.array().cast("array<struct<i:int,j:int>>"))).alias("cells"))
    together = docs.join(meeting, ["id", "digest"]).withColumn("cell", F.explode("cells")).select(
        "set", "cell.i", "cell.j", "row", "column", "node", "group", "text")

    def compare(rows):
        hashes = WordHashes()
        for (_, i, j), found in groupby(rows, key=lambda r: r[:3]):
            left, right, seen = [], [], set()
            for *_, row, column, node, group, text in found:
                if node in seen:  # a repeated row
                    continue
                seen.add(node)
                member = node, group, _elements(text, hashes)
                if row == i:
                    left.append(member)
                if column == j:
                    right.append(member)
            if left and right:
                yield from joining_links(left, right, least)

    sorted_cells = together.repartition("set", "i", "j").sortWithinPartitions("set", "i", "j")
    return map_columns(sorted_cells, together.columns, T._parse_datatype_string("a long, b long"), compare)


def _undecided(banded: DataFrame) -> DataFrame:
    """Members (set, node, group, asks) of the bands whose texts (node, band, star, group) are still in several groups.

    All texts outside a band's largest group ask; bands with the same texts are one set. Two texts that were compared as
    a star already are no set.
    """
    groups = banded.groupBy("band", "group").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("code"), F.min("node").alias("first"),
        F.max(F.struct("node", "star")).alias("last"))
    sets = groups.groupBy("band").agg(
        F.max(F.struct("n", "group"))["group"].alias("home"), F.count(F.lit(1)).alias("groups"), F.sum("n").alias("n"),
        F.bit_xor("code").alias("code"), F.min("first").alias("first"), F.max("last").alias("last"))
    open_sets = sets.where((F.col("groups") > 1) & ((F.col("n") > 2) | (F.col("last.star") != F.col("first"))))
    once = open_sets.groupBy("n", "code", "first", "last.node").agg(F.min(F.struct("band", "home")).alias("set")).select("set.*")
    return banded.join(once, "band").select(F.col("band").alias("set"), "node", "group", (F.col("group") != F.col("home")).alias("asks"))


def group_near_duplicates(docs: DataFrame, least_similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's id and ``group_id``, the least id of the documents that it hangs together with.

    Equal texts are one group, the empty one included, and null counts as empty. A text of one to four words has one
    shingle. Rows that share an id come back as often as they do in ``docs``, each in its own text's group; rows without
    an id have no group.

    Each text is first compared with one other, the one that stands for most of its bands. That joins most copies. Then
    only bands that still hold several groups are compared text by text.
    """
    signed = stored(_signed(docs, id_column, text_column))
    # One row for each text stands for all its copies.
    first = signed.groupBy("digest").agg(F.min(F.struct("id", "size", "bands")).alias("of")).select("digest", "of.*")
    texts = stored(first.withColumn("node", F.monotonically_increasing_id()))
    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = docs.select(F.col(id_column).alias("id"), F.unhex(F.md5(text.cast("binary"))).alias("digest"), text.alias("text"))

    every = texts.select("node", F.explode("bands").alias("band"))
    met = every.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    banded = stored(every.join(met.select("band", "least"), "band"))
    shared = banded.groupBy("node", "least").agg(F.count(F.lit(1)).alias("bands"))
    stars = stored(shared.groupBy("node").agg(F.max_by("least", F.struct("bands", -F.col("least"))).alias("star")))
    rays = stars.where("node <> star")
    members = rays.select(F.col("star").alias("set"), "node", F.col("node").alias("group"), F.lit(False).alias("asks")).unionByName(
        rays.select(F.col("star").alias("set")).distinct().select("set", F.col("set").alias("node"), F.col("set").alias("group"), F.lit(True).alias("asks")))
    joined = connected_components(_similar(keyed, texts, members, least_similarity))

    grouped = stars.join(joined, "node", "left").select("node", "star", F.coalesce("component", "node").alias("group"))
    rest = _similar(keyed, texts, _undecided(banded.select("node", "band").join(grouped, "node")), least_similarity)
    groups = connected_components(rest.unionByName(joined.select(F.col("node").alias("a"), F.col("component").alias("b"))))

    named = texts.select("digest", "id", "node").join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    least_ids = named.groupBy("group").agg(F.min("id").alias("group_id"))
    found = signed.select("id", "digest").join(named.join(least_ids, "group").select("digest", "group_id"), "digest")
    nameless = docs.where(F.col(id_column).isNull()).select(id_column, F.col(id_column).alias("group_id"))
    return found.select(F.col("id").alias(id_column), "group_id").unionByName(nameless)


def drop_near_duplicates(docs: DataFrame, least_similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each group: the one with the least id, and of its repeated rows one.

    Documents without an id only stand for a group in which no document has one. Ids are whole numbers.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    # A missing id is made from the text, above all usual ids.
    made = F.xxhash64(text).bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    keyed = docs.select("*", F.coalesce(F.col(id_column).cast("long"), made).alias("_key"))
    groups = group_near_duplicates(keyed.select("_key", F.col(text_column).alias("_text")), least_similarity, "_key", "_text")
    kept = keyed.join(groups.where("_key <> group_id").select("_key").distinct(), "_key", "left_anti")
    # Only texts of repeated keys are shuffled, and those are few.
    repeated = stored(groups.where("_key = group_id").groupBy("_key").count().where("count > 1").select("_key"))
    single = kept.join(repeated, "_key", "left_anti").select(*docs.columns)
    again = kept.join(repeated, "_key", "left_semi").withColumn("_digest", F.md5(text)).dropDuplicates(["_key", "_digest"])
    return single.unionByName(again.select(*docs.columns))
