"""Personal data in texts: fixed forms first, then what stands where such data stand.

Every text is searched for e-mail addresses, IP addresses, card numbers and phone
numbers in their usual forms. These are the seeds. The last word before a seed, the last
two and the last three are lexical patterns ("at", "me at", "call me at"), and patterns and the identifiers found after them
form a graph that Spark scores in turns: a pattern is as sure of a kind as the
identifiers it stands before, an identifier as its patterns. Patterns that stand
before enough seeds and are sure enough then tell identifiers in forms that the
fixed search misses, such as a phone number without a country code or an IP address
with brackets around its dots. What they tell are seeds in turn: where these identifiers
stand again, further patterns are learned, until none are new.

Spans are counted in code points, with the end exclusive.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from ipaddress import AddressValueError, IPv6Address

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitroll.llm.shared import written

KINDS = ("email", "ip", "card", "phone")
#: Words of the longest pattern, and the characters looked at for them.
CONTEXT_WORDS, CONTEXT_CHARACTERS = 3, 90
#: Turns of scoring, distinct seeds that a pattern needs, and the score from which it is believed.
TURNS, ENOUGH_SEEDS, SURE = 3, 5, 0.8
#: Times that what patterns tell is used to learn further ones, at most.
GENERATIONS = 10

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
#: Looser forms that only a pattern can confirm. Each kind's digits must be this many.
LOOSE_NUMBER = re.compile(r"(?<![\w.+-])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![\w-])")
LOOSE_EMAIL = re.compile(r"(?<!\S)[^\s@<>()\[\],;:]{1,64}(?:@|\(at\)|\[at\])[^\s@<>()\[\],;:]{1,255}")
LOOSE_IP = re.compile(r"(?<![\w.])[0-9]{1,3}(?: ?(?:\.|[\[(](?:\.|dot)[\])]) ?[0-9]{1,3}){3}(?!\w|\.[0-9])")
IP_6 = re.compile(r"(?<![\w:.])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])")
LOOSE_DIGITS = {"card": (13, 19), "phone": (7, 15)}

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; what follows an @ decides, so each @ is looked at once."""
    after, at = 0, text.find("@")
    while at >= 0:
        before = text[after:at]
        start = after + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        after = domain.end() if domain else at + 1
        at = text.find("@", after)


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def fixed_forms(text: str) -> list[Span]:
    """All spans of the four kinds in their usual forms, by kind and then by place."""
    out = [("email", a, b) for a, b in _emails(text)]
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p) <= 255 for p in (x.lstrip("0") or "0" for x in m.group().split("."))):
            out.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = NOT_DIGIT.sub("", m.group())
            if 13 <= len(digits) <= 19 and _luhn(digits):
                out.append(("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(NOT_DIGIT.sub("", m.group())) <= 15:
                out.append(("phone", *m.span()))
    return out


def _is_ip_6(address: str) -> bool:
    try:
        return IPv6Address(address).packed != bytes(16)
    except AddressValueError:
        return False


def _loose_forms(text: str, taken: list[Span]) -> dict[tuple[int, int], list[str]]:
    """Spans that may be personal data and touch none of those already found, with the kinds that they may be."""
    found = defaultdict(list)
    for m in LOOSE_NUMBER.finditer(text):
        digits = len(NOT_DIGIT.sub("", m.group()))
        found[m.span()] += [kind for kind, (least, most) in LOOSE_DIGITS.items() if least <= digits <= most]
    if "@" in text or "at)" in text or "at]" in text:
        for m in LOOSE_EMAIL.finditer(text):
            found[m.span()].append("email")
    for m in LOOSE_IP.finditer(text):
        if all(int(part) <= 255 for part in NOT_DIGIT.split(m.group())):
            found[m.span()].append("ip")
    if text.count(":") > 1:
        for m in IP_6.finditer(text):
            if _is_ip_6(m.group()):
                found[m.span()].append("ip")
    return {(start, end): kinds for (start, end), kinds in found.items() if all(end <= a or start >= b for _, a, b in taken)}


def _patterns(text: str, start: int) -> list[str]:
    """The last word before a span, the last two and so on, in lower case."""
    first = max(0, start - CONTEXT_CHARACTERS)
    words = text[first:start].lower().split()
    if first and words and not text[first - 1].isspace() and not text[first].isspace():
        del words[0]  # only its end was looked at
    return [" ".join(words[-n:]) for n in range(1, min(CONTEXT_WORDS, len(words)) + 1)]


def _mentions(docs: DataFrame, text: str) -> DataFrame:
    """Each row's number and key with what stands in its text: (kind or null, kinds that it may be, start, end, patterns, identifier)."""
    names = pa.list_(pa.string())
    mention = pa.list_(
        pa.struct([("kind", pa.string()), ("may", names), ("start", pa.int32()), ("end", pa.int32()), ("patterns", names), ("identifier", pa.string())])
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            found = []
            for value in batch.column(1):
                whole = value.as_py() or ""
                fixed = fixed_forms(whole)
                spans = [(k, [k], a, b) for k, a, b in fixed]
                spans += [(None, may, a, b) for (a, b), may in _loose_forms(whole, fixed).items()]
                found.append(
                    [
                        {"kind": k, "may": may, "start": a, "end": b, "patterns": _patterns(whole, a), "identifier": whole[a:b].lower()}
                        for k, may, a, b in spans
                    ]
                )
            rows = pa.array(range(row, row + len(found)), pa.int64())
            row += len(found)
            yield pa.RecordBatch.from_arrays([rows, batch.column(0), pa.array(found, mention)], names=["row", "key", "mentions"])

    key_type = docs.schema[0].dataType.simpleString()
    item = "struct<kind:string,may:array<string>,start:int,end:int,patterns:array<string>,identifier:string>"
    return docs.mapInArrow(search, f"row long, key {key_type}, mentions array<{item}>")


def _scored_patterns(graph: DataFrame, seeds: DataFrame) -> DataFrame:
    """(pattern, kind, score) of the patterns that are sure of a kind, given ``seeds`` (identifier, kind, score)."""
    # Only patterns with enough seeds can be believed, so only they are scored.
    able = graph.join(seeds, "identifier").groupBy("pattern", "kind").agg(F.count("*").alias("seeds")).filter(F.col("seeds") >= ENOUGH_SEEDS)
    edges = written(graph.join(able, "pattern").select("pattern", "kind", "identifiers", "identifier"), "pattern-graph")
    known = seeds
    for _ in range(TURNS):
        scored = (
            edges.join(known, ["identifier", "kind"])
            .groupBy("pattern", "kind")
            .agg((F.sum("score") / F.first("identifiers")).alias("pattern_score"))
        )
        reached = edges.join(scored, ["pattern", "kind"]).groupBy("identifier", "kind").agg(F.avg("pattern_score").alias("score"))
        known = reached.unionByName(seeds).groupBy("identifier", "kind").agg(F.max("score").alias("score"))
    return scored.filter(F.col("pattern_score") >= SURE).select("pattern", "kind", F.col("pattern_score").alias("score"))


def sure_patterns(mentions: DataFrame) -> DataFrame:
    """(pattern, kind, score) of the patterns that tell a kind.

    ``mentions`` has one row for each mention and pattern: (pattern, identifier, kind or null,
    kinds that it ``may`` be).
    """
    edges = mentions.groupBy("pattern", "identifier").agg(F.max("kind").alias("seed"), F.max("may").alias("may"))
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("identifiers")).filter(F.col("identifiers") >= ENOUGH_SEEDS)
    seeds = written(edges.filter("seed is not null").select("identifier", F.col("seed").alias("kind"), F.lit(1.0).alias("score")).distinct(), "seeds")
    graph = written(edges.join(sizes, "pattern"), "mention-graph")
    for _ in range(GENERATIONS):
        sure = written(_scored_patterns(graph, seeds), "sure-patterns")
        told = graph.join(sure, "pattern").filter(F.array_contains("may", F.col("kind"))).groupBy("identifier", "kind").agg(F.max("score").alias("score"))
        new = written(told.join(seeds, ["identifier", "kind"], "left_anti"), "new-seeds")
        if new.isEmpty():
            break
        seeds = seeds.unionByName(new)
    return sure


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fixed, spans) of every row: spans in fixed form, and those with what the patterns add.

    Both are arrays of (kind, start, end), by kind in the order of ``KINDS`` and then
    by start. Null and empty texts have none. Repeated rows each get their own.
    """
    rows = written(_mentions(docs.select(F.col(key), F.col(text)), text), "mentions")
    single = rows.select("row", F.explode("mentions").alias("m")).select("row", "m.*", F.explode("m.patterns").alias("pattern"))
    patterns = sure_patterns(single.select("pattern", "identifier", "kind", "may"))
    added = (
        single.filter("kind is null").drop("kind").join(patterns.alias("p"), "pattern").filter(F.array_contains("may", F.col("p.kind")))
        .groupBy("row", "start", "end").agg(F.max_by("p.kind", F.struct("p.score", F.length("pattern"), "p.kind")).alias("kind"))
        .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added"))
    )
    kinds = F.array(*map(F.lit, KINDS))
    ordered = lambda spans: F.transform(
        F.array_sort(F.transform(spans, lambda s: F.struct(F.array_position(kinds, s["kind"]).alias("nth"), s["start"].alias("start"), s["end"].alias("end")))),
        lambda s: F.struct(F.element_at(kinds, s["nth"].cast("int")).alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    span = lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end"))
    fixed = F.transform(F.filter("mentions", lambda m: m["kind"].isNotNull()), span)
    return rows.withColumn("fixed", fixed).join(added, "row", "left").select(
        F.col("key").alias(key),
        ordered(F.col("fixed")).alias("fixed"),
        ordered(F.concat("fixed", F.coalesce("added", F.array().cast("array<struct<kind:string,start:int,end:int>>")))).alias("spans"),
    )


def listed(spans: str):
    """An array of spans as text: kind:start:end, parted by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text, spans):
    """``text`` with each span replaced by its kind in brackets; spans that overlap are replaced as one."""
    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state, s):
        label = F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
        fresh = F.concat(state["done"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), label)
        return F.struct(
            F.when(s["start"] >= state["at"], fresh).otherwise(state["done"]).alias("done"),
            F.greatest(state["at"], s["end"]).alias("at"),
        )

    return F.aggregate(by_place, start, step, lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text))))
