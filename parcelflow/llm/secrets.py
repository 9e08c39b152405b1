"""Secrets in documents: rules as regular expressions behind a trigram index.

From each rule's pattern follows which trigrams a text must hold to match at
all. Postings list the documents of each such trigram; intersecting them leaves
few candidates, and only on those does a rule's pattern run. A rule without
mandatory trigrams scans every text.

Matches are found, placed and masked by built-in column functions. Text
positions are Unicode code points.
"""

from __future__ import annotations

from re import _parser
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.rows import same_document, text_key, whole

#: Set a match apart in a marked text, and what leads to a secret from the secret; in texts they are read as SPARE.
MARK, TURN, SPARE = "\x01", "\x02", "\x03"
#: The most alternatives that the trigram query of a rule keeps apart.
MOST_ALTERNATIVES = 64
MASK = "[secret]"


@dataclass(frozen=True)
class Rule:
    """A secret is ``head`` and then ``least`` or more characters ``chars``; ``lead`` may have to stand before it.

    With a lead, a match takes all the characters it can and is then dropped if
    they are too few. A rule without one can have a ``tail``, what belongs to the
    secret after these characters.
    """

    kind: str
    lead: str
    head: str
    chars: str
    least: int
    tail: str = ""

    @property
    def finding(self) -> str:
        return f"({self.lead})({self.head}{self.chars}+)" if self.lead else self.masking

    @property
    def masking(self) -> str:
        return f"({self.lead})({self.head}{self.chars}{{{self.least},}}{self.tail})"


#: What may stand between two lines of a key: white space, also as escapes, and the marks of quoted lines and strings.
GAP = r"""(?:[\s>"'+]|\\[nrt])*+"""
#: A key after its BEGIN line: all up to the END line or, if that is missing, header fields and lines of base64.
#: Only the last two lines may be short: the rest of the key and a checksum.
KEY_BODY = (
    r"(?:(?:(?!-----)[\s\S])*+-----END [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
    rf"|(?:{GAP}[A-Za-z-]++: [^\n\\]*+)*+(?:{GAP}[A-Za-z0-9+/=]{{16,}}+)++"
    r"""(?:(?:\r?\n|(?:\\r)?\\n)[ \t>"']*+[A-Za-z0-9+/=]{1,15}+(?=[ \t"',;]*+(?:[\r\n\\]|$))){0,2}+)?"""
)

RULES = [
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "", "[A-Za-z0-9+/_.=-]", 6),
    Rule("access", "", "AKIA", "[A-Z0-9]", 16),
    Rule("hex", "", "", "[0-9a-f]", 24),
    Rule("forge", "", "gh[pousr]_", "[A-Za-z0-9]", 36),
    Rule("chat", "", "xox[abprs]-", "[A-Za-z0-9-]", 10),
    Rule("cloud", "", "AIza", "[A-Za-z0-9_-]", 35),
    Rule("payment", "", "[rs]k_live_", "[A-Za-z0-9]", 16),
    Rule("web", "", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", "[A-Za-z0-9_-]", 16),
    Rule("private", "", "-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?", "-", 5, KEY_BODY),
]
BASE_KINDS = ("assign", "access", "hex")


def trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i : i + 3] for i in range(len(text) - 2))


def fewest(sets: set[frozenset[str]]) -> set[frozenset[str]]:
    """``sets`` without those that hold another."""
    return {x for x in sets if not any(y < x for y in sets)}


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which is whole in every lower-case text that ``pattern`` matches.

    An empty list says that no trigram is mandatory. Runs of the pattern that
    stand for few strings are spelt out; each run adds a condition.
    """
    found: set[frozenset[str]] = {frozenset()}

    def settle(strings: set[str]) -> None:
        nonlocal found
        both = fewest({x | trigrams(y) for x, y in product(found, strings)})
        if len(both) <= MOST_ALTERNATIVES:
            found = both

    def spelt(items) -> set[str] | None:
        """All strings that ``items`` match, or None, with what is mandatory settled."""
        strings, whole = {""}, True
        for op, arg in items:
            match str(op):
                case "LITERAL":
                    more = {chr(arg).lower()}
                case "IN" if all(str(o) == "LITERAL" for o, _ in arg):
                    more = {chr(c).lower() for _, c in arg}
                case "SUBPATTERN":
                    more = spelt(arg[3])
                case "BRANCH":
                    each = [spelt_alone(x) for x in arg[1]]
                    more = None if None in each else set().union(*each)
                case "MAX_REPEAT" if arg[:2] == (0, 1):
                    inner = spelt_alone(arg[2])
                    more = None if inner is None else inner | {""}
                case _:
                    more = None
            if more is None or len(strings) * len(more) > MOST_ALTERNATIVES:
                settle(strings)
                strings, whole = more or {""}, False
            else:
                strings = {x + y for x, y in product(strings, more)}
        if not whole:
            settle(strings)
        return strings if whole else None

    def spelt_alone(items) -> set[str] | None:
        """As ``spelt`` for what may not take part in a match: nothing in it is mandatory."""
        nonlocal found
        before = found
        strings = spelt(items)
        found = before
        return strings

    if strings := spelt(_parser.parse(pattern)):
        settle(strings)
    return [] if frozenset() in found else sorted(found, key=sorted)


def trigram_postings(docs: DataFrame, wanted: list[str]) -> DataFrame:
    """The index: a row ``(trigram, doc_id, copy)`` for each of the ``wanted`` trigrams in each lower-case text."""
    held = F.filter(F.lit(wanted).cast("array<string>"), lambda trigram: F.contains(F.col("_lower"), trigram))
    lower = docs.select("doc_id", text_key(F.col("text")).alias("copy"), F.lower("text").alias("_lower"))
    return lower.select(F.explode(held).alias("trigram"), "doc_id", "copy")


def candidates(postings: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """``(doc_id, copy, kinds)``: the documents in all postings of an alternative of a rule, by intersection."""
    rows = [(kind, n, t, len(alt)) for kind, query in queries.items() for n, alt in enumerate(query) for t in alt]
    wanted = postings.sparkSession.createDataFrame(rows, "kind string, alternative int, trigram string, size int")
    # One row per rule, alternative and trigram: as small as the rules.
    hits = postings.distinct().join(F.broadcast(wanted), "trigram").groupBy("doc_id", "copy", "kind", "alternative", "size").count()
    return hits.where("count = size").groupBy("doc_id", "copy").agg(F.collect_set("kind").alias("kinds"))


def with_candidate_kinds(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with ``kinds``: the rules whose mandatory trigrams its text holds, or null."""
    queries = {rule.kind: trigram_query(rule.finding) for rule in rules}
    wanted = sorted({t for query in queries.values() for alternative in query for t in alternative})
    found = candidates(trigram_postings(docs, wanted), queries)
    return whole(docs).join(found, same_document("doc_id", "copy"), "left").select("doc", "kinds")


def applies(rule: Rule) -> Column:
    """Whether ``rule`` has to look at a text: it has no mandatory trigrams, or the text holds them."""
    return F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False)) if trigram_query(rule.finding) else F.lit(True)


def spans_of(text: Column, rule: Rule, place: int) -> Column:
    """``{start, place, end, kind}`` of the leftmost matches of ``rule`` that do not overlap, by start."""
    kind = "struct<start:int,place:int,end:int,kind:string>"
    parts = F.split(F.regexp_replace(text, rule.finding, f"{MARK}$1{TURN}$2{MARK}"), MARK)

    def step(state: Column, part: Column) -> Column:
        end = state.at + F.char_length(part) - state.inside.cast("int")
        secret = F.char_length(F.substring_index(part, TURN, -1))
        span = F.struct(state.at.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        found = F.when(state.inside & (secret >= rule.least), F.concat(state.spans, F.array(span))).otherwise(state.spans)
        return F.struct(end.alias("at"), (~state.inside).alias("inside"), found.alias("spans"))

    none = F.array().cast(f"array<{kind}>")
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), none.alias("spans"))
    return F.aggregate(parts, start, step, lambda state: state.spans)


def found_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``(doc_id, secrets)`` of every document: its spans by start, then by the order of ``rules``.

    ``end`` is exclusive. A null text counts as empty. Repeated rows are kept.
    """
    texts = with_candidate_kinds(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), rules)
    texts = texts.select("doc.*", "kinds")
    plain = F.translate("text", MARK + TURN, SPARE * 2)
    plain = F.when(F.contains("text", F.lit(MARK)) | F.contains("text", F.lit(TURN)), plain).otherwise(F.col("text"))
    texts = texts.withColumn("text", plain)
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")
    each = [F.when(applies(r) & F.col("text").rlike(r.masking), spans_of(F.col("text"), r, n)).otherwise(none) for n, r in enumerate(rules)]
    return texts.select("doc_id", F.array_sort(F.concat(*each)).alias("secrets"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def masked_documents(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """All rows of ``docs`` with every secret in ``text`` replaced by ``[secret]``; ``n_chars`` follows the text.

    Rules with a tail go first: masking what another rule finds in a key would hide the rest of the key from them.
    """
    found = with_candidate_kinds(docs, rules).withColumn("masked", F.col("doc.text"))
    for rule in sorted(rules, key=lambda rule: not rule.tail):  # a column of its own each time: nested in one another, the choices would double
        masked = F.regexp_replace("masked", rule.masking, f"$1{MASK}")
        found = found.withColumn("masked", F.when(applies(rule), masked).otherwise(F.col("masked")))
    changed = {"text": F.col("masked"), "n_chars": F.char_length("masked").cast("long")}
    return found.select(*(changed.get(name, F.col(f"doc.`{name}`")).alias(name) for name in docs.columns))
