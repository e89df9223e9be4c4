"""Secrets in text: known patterns, and strings whose format an inferred grammar finds likely.

Credentials that the known patterns label are the training strings.  For each kind they form a prefix
tree; states whose futures are statistically compatible are merged, which leaves a small probabilistic
automaton of the kind's format.  Every other string in the corpus that could be a credential is then
scored by these automata, so a key is found where no pattern names it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.functions import pandas_udf

from emberlens.llm.columns import text_or_empty
from emberlens.session import settled

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?:[Pp][Aa][Ss][Ss][Ww](?:[Oo][Rr])?[Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: What an unlabelled credential may look like: a long run of its usual characters, with a digit and a letter among them.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
LEAST_VALUE = 6
#: Labelled credentials of each kind that an automaton learns from.
SAMPLE = 1000
#: Share of the labelled credentials that may score below the threshold of their own automaton.
MISSED = 0.01


def spans_of(text: str) -> list[tuple[str, int, int, str]]:
    """Known secrets and other candidates, in code points; a candidate's kind is null."""
    found = [("assign", m.start(), m.end(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= LEAST_VALUE]
    found += [("access", m.start(), m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end(), m[0]) for m in HEX.finditer(text)]
    known = [(a, b) for _, a, b, _ in found]
    for m in CANDIDATE.finditer(text):
        if not any(a < m.end() and m.start() < b for a, b in known):
            found.append((None, m.start(), m.end(), m[0]))
    return found


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("value", T.StringType())]))


@pandas_udf(SPANS)
def scanned(texts: pd.Series) -> pd.Series:
    names = ("kind", "start", "end", "value")
    return texts.map(lambda text: [dict(zip(names, x)) for x in spans_of(text)])


def symbols(value: str) -> list[str]:
    """The string by kinds of character, as formats are made of kinds: digits, hexadecimal and other letters by case, signs."""
    return ["0" if c.isdigit() else "f" if c in "abcdef" else "F" if c in "ABCDEF" else "z" if c.islower() else "Z" if c.isupper() else c for c in value]


class Automaton:
    """A probabilistic automaton: how often each state was passed, ended in, and left by each symbol."""

    def __init__(self, strings: Iterable[str], alpha: float = 0.05) -> None:
        self.passed, self.ended, self.next, self.left = [0], [0], [{}], [{}]
        for string in strings:
            state = 0
            self.passed[0] += 1
            for s in symbols(string):
                if s not in self.next[state]:
                    self.next[state][s] = len(self.passed)
                    self.passed.append(0), self.ended.append(0), self.next.append({}), self.left.append({})
                self.left[state][s] = self.left[state].get(s, 0) + 1
                state = self.next[state][s]
                self.passed[state] += 1
            self.ended[state] += 1
        self.slack = math.sqrt(0.5 * math.log(2 / alpha))
        self.merge_states()

    def differ(self, a: int, b: int) -> bool:
        """Whether the two states, or any that follow them alike, end or go on at significantly different rates."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self.passed[a], self.passed[b]
            if not n or not m:
                continue
            bound = self.slack * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ended[a] / n - self.ended[b] / m) > bound:
                return True
            for s in self.next[a].keys() | self.next[b].keys():
                if abs(self.left[a].get(s, 0) / n - self.left[b].get(s, 0) / m) > bound:
                    return True
                if s in self.next[a] and s in self.next[b]:
                    todo.append((self.next[a][s], self.next[b][s]))
        return False

    def fold(self, a: int, b: int) -> None:
        """Add the tree that hangs from state b to state a."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            self.passed[a] += self.passed[b]
            self.ended[a] += self.ended[b]
            for s, target in self.next[b].items():
                self.left[a][s] = self.left[a].get(s, 0) + self.left[b][s]
                if s in self.next[a]:
                    todo.append((self.next[a][s], target))
                else:
                    self.next[a][s] = target

    def merge_states(self) -> None:
        """Settle the states from the root outwards: each is merged into the first compatible settled one, or settled itself."""
        settled_states, edge = [0], [(0, s) for s in sorted(self.next[0])]
        while edge:
            parent, s = edge.pop(0)
            state = self.next[parent][s]
            if state in settled_states:
                continue
            home = next((r for r in settled_states if not self.differ(r, state)), None)
            if home is None:
                settled_states.append(state)
                edge += [(state, x) for x in sorted(self.next[state])]
            else:
                self.next[parent][s] = home
                self.fold(home, state)
                edge += [(home, x) for x in sorted(self.next[home]) if self.next[home][x] not in settled_states and (home, x) not in edge]

    def score(self, value: str) -> float:
        """The mean log-probability of a symbol, the end included; an unseen step counts as seen half a time."""
        state, total, marks = 0, 0.0, symbols(value)
        for s in marks:
            total += math.log((self.left[state].get(s, 0) + 0.5) / (self.passed[state] + 1))
            state = self.next[state].get(s, state)
        return (total + math.log((self.ended[state] + 0.5) / (self.passed[state] + 1))) / (len(marks) + 1)


def learned(labelled: DataFrame, sample: int = SAMPLE) -> dict[str, tuple[Automaton, float]]:
    """For each kind an automaton and its threshold, from at most `sample` labelled credentials of the kind.

    A quarter of them is held out to set the threshold.
    """
    drawn = labelled.distinct().withColumn("draw", F.xxhash64("value"))
    found = {}
    for kind in KINDS:
        values = [r.value for r in drawn.where(F.col("kind") == kind).orderBy("draw", "value").limit(sample).collect()]
        held, rest = values[::4], [v for i, v in enumerate(values) if i % 4]
        if rest:
            automaton = Automaton(rest)
            scores = sorted(automaton.score(v) for v in held)
            found[kind] = automaton, scores[int(len(scores) * MISSED)]
    return found


def with_secrets(docs: DataFrame, text_col: str = "text", sample: int = SAMPLE) -> DataFrame:
    """One row per row of `docs`: struct `doc` with its columns but the text, and its `secrets`.

    `secrets` lists kind, start, end (in code points, end exclusive) and value by start.  The kinds are
    `assign` (a value given to a password, secret, token or key), `access` and `hex`, found by pattern,
    and `format`, found by an automaton.  A null text has none.
    """
    rest = F.struct(*(docs[c] for c in docs.columns if c != text_col), F.lit(0).alias("_"))
    rows = settled(docs.select(rest.alias("doc"), scanned(text_or_empty(docs, text_col)).alias("spans")))
    labelled = rows.select(F.explode("spans").alias("s")).where("s.kind is not null").select("s.kind", "s.value")
    automata = learned(labelled, sample)

    @pandas_udf(SPANS)
    def judged(lists: pd.Series) -> pd.Series:
        likely = lambda v: any(automaton.score(v) >= least for automaton, least in automata.values())
        return lists.map(lambda spans: [s if s["kind"] else {**s, "kind": "format"} for s in spans if s["kind"] or likely(s["value"])])

    order = F.create_map(*(x for i, kind in enumerate((*KINDS, "format")) for x in (F.lit(kind), F.lit(i))))
    ranked = F.transform(judged("spans"), lambda s: F.struct(s["start"], order[s["kind"]].alias("rank"), s["kind"], s["end"], s["value"]))
    in_order = F.transform(F.array_sort(ranked), lambda s: F.struct(s["kind"], s["start"], s["end"], s["value"]))
    return rows.select("doc", in_order.alias("secrets"))
