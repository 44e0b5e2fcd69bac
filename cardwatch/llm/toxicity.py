"""Toxicity of whole texts by a lexicon that also catches misspelled terms.

The lexicon is learned from labelled documents: words, and beginnings of words for languages that inflect or join
them, that toxic documents have far more often than others. Its terms form a trie. A word is looked up by running
its Levenshtein automaton along the trie: the state after a path of the trie holds the distances between that path
and all beginnings of the word, and a path ends as soon as all of them exceed the tolerance.

Each term found is weighed by the words around it: between quotation marks, or near a word that reports speech, it
is rather quoted than said and counts less. A logistic model turns the weighted sums into a score.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.labelled import bounded_sample, sampled_texts

WORD = re.compile(r"\w+")
#: Words that report what somebody else said, in English, German, French and Spanish.
REPORTING = frozenset("""said says wrote called quote quoted quotes sagte schrieb nannte zitat dit écrit appelé citation
dijo escribió llamó cita""".split())
QUOTES = re.compile(r"[\"“”„«»]")
KEPT_WORDS = 500_000


@dataclass(frozen=True)
class Rules:
    """Bound of the labelled sample; how often, and how much more often than others, toxic documents have a term;
    the tolerance in edits, from which length of word and from which weight of term, as misspelled forms of weak terms
    are mostly other words; and how the context counts."""

    documents: int = 20_000
    shortest: int = 4
    support: float = 0.004
    lift: float = 15.0
    edits: int = 1
    fuzzy_from: int = 5
    fuzzy_weight: float = 5.0
    context: int = 6
    quoted_weight: float = 0.25


class Trie:
    """Terms as a trie; a term that ends in * matches all words that begin with it."""

    def __init__(self, terms: dict[str, float], rules: Rules):
        self.rules, self.root, self.sure = rules, {}, {}
        self._parts: set[tuple[str, str]] = set()
        for term, weight in terms.items():
            self._add(self.root, term, weight)
            if term[-1] != "*" and len(term) >= rules.fuzzy_from and weight >= rules.fuzzy_weight:
                self._add(self.sure, term, weight)
                half = len(term) // 2
                self._parts |= {("begins", term[:half]), ("ends", term[half:])}
        self._sizes = sorted({len(part) for _, part in self._parts})

    @staticmethod
    def _add(node: dict, term: str, weight: float) -> None:
        for letter in term:
            node = node.setdefault(letter, {})
        node[""] = weight

    def weight(self, word: str) -> float:
        """Weight of the best term that matches a word: exactly, by its beginning, or within the allowed edits."""
        node, best = self.root, 0.0
        for letter in word:
            best = max(best, node.get("*", {}).get("", 0.0))
            node = node.get(letter)
            if node is None:
                break
        else:
            best = max(best, node.get("", 0.0), node.get("*", {}).get("", 0.0))
        if best or len(word) < self.rules.fuzzy_from or self.rules.edits == 1 and not self._may_match(word):
            return best
        return self._near(self.sure, word, list(range(len(word) + 1)))

    def _may_match(self, word: str) -> bool:
        """One edit leaves the first or the second half of a term whole."""
        return any(("begins", word[:n]) in self._parts or ("ends", word[-n:]) in self._parts for n in self._sizes)

    def _near(self, node: dict, word: str, state: list[int]) -> float:
        best = node[""] / (1 + state[-1]) if "" in node and state[-1] <= self.rules.edits else 0.0
        for letter, below in node.items():
            if letter:
                after = [state[0] + 1]
                for i, other in enumerate(word):
                    after.append(min(after[i] + 1, state[i + 1] + 1, state[i] + (letter != other)))
                if min(after) <= self.rules.edits:
                    best = max(best, self._near(below, word, after))
        return best


@dataclass
class ToxicityModel:
    """A lexicon with the weights of a logistic model on what it finds."""

    terms: dict[str, float]
    rules: Rules
    coefficients: np.ndarray = field(default_factory=lambda: np.array([-2.0, 1.0, 1.0, 0.0]))

    def __post_init__(self):
        self._trie, self._known = Trie(self.terms, self.rules), {}

    def __reduce__(self):
        return ToxicityModel, (self.terms, self.rules, self.coefficients)

    def found(self, text: str | None) -> np.ndarray:
        """Inputs of the score: a constant, weighted finds in all, per root of the length, and the strongest one."""
        lowered, total, strongest = (text or "").lower(), 0.0, 0.0
        words = WORD.findall(lowered)
        known = self._known
        if len(known) > KEPT_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self._trie.weight(word)
        if any(map(known.__getitem__, words)):
            for match in WORD.finditer(lowered):
                weight = known[match[0]]
                if weight:
                    weight *= self.rules.quoted_weight if self._quoted(lowered, match) else 1.0
                    total, strongest = total + weight, max(strongest, weight)
        return np.array([1.0, math.log1p(total), total / math.sqrt(len(words) + 20), strongest])

    def _quoted(self, text: str, match: re.Match) -> bool:
        """Whether a find stands between quotation marks of its line, or near a word that reports speech."""
        begin, end = text.rfind("\n", 0, match.start()) + 1, text.find("\n", match.end())
        before, after = text[max(begin, match.start() - 200):match.start()], text[match.end():match.end() + 200]
        if len(QUOTES.findall(before)) % 2 and QUOTES.search(after if end < 0 else after[:max(0, end - match.end())]):
            return True
        near = WORD.findall(before)[-self.rules.context:] + WORD.findall(after)[:self.rules.context]
        return not REPORTING.isdisjoint(near)

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(inputs @ self.coefficients, -30, 30)))


def document_terms(text: str, rules: Rules) -> set[str]:
    """The words of a text, and the beginnings of its words written with *."""
    words = {word for word in WORD.findall(text.lower()) if len(word) >= rules.shortest}
    return words | {word[:n] + "*" for word in words for n in range(rules.shortest, len(word))}


def term_counts(texts: DataFrame, rules: Rules, among: frozenset[str] | None = None) -> DataFrame:
    """In how many of the texts each term occurs, or each of the given terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                terms = document_terms(text.as_py(), rules)
                counts.update(terms if among is None else terms & among)
        yield pa.RecordBatch.from_arrays([pa.array([*counts], pa.string()), pa.array([*counts.values()], pa.int64())],
                                         ["term", "documents"])

    counted = texts.select("text").mapInArrow(run, "term string, documents long")
    return counted.groupBy("term").agg(F.sum("documents").alias("documents"))


def stems(term: str, rules: Rules) -> list[str]:
    """The beginnings of a term that match whatever it matches."""
    return [term[:n] + "*" for n in range(rules.shortest, len(term.rstrip("*")) + 1)]


def learn_terms(toxic: DataFrame, others: DataFrame, rules: Rules) -> dict[str, float]:
    """Terms that are common enough in toxic texts and much rarer in others, with the logarithm of that lift.

    A beginning is left out if one longer term is nearly as common; of several beginnings that remain, the shortest
    stands for the others.
    """
    n_toxic, n_others = toxic.count(), others.count()
    least = max(3, rules.support * n_toxic)
    common = {row.term: row.documents for row in term_counts(toxic, rules).where(F.col("documents") >= least).collect()}
    elsewhere = {row.term: row.documents for row in term_counts(others, rules, frozenset(common)).collect()}
    lifts = {term: (count / n_toxic) / ((elsewhere.get(term, 0) + 0.5) / (n_others + 1)) for term, count in common.items()}
    chosen: dict[str, float] = {}
    vague = {stem for term in common for stem in stems(term, rules)
             if stem != term and common[term] >= 0.9 * common.get(stem, math.inf)}
    for term in sorted(lifts.keys() - vague, key=lambda term: (len(term.rstrip("*")), term)):
        if lifts[term] >= rules.lift and not any(stem in chosen for stem in stems(term, rules)):
            chosen[term] = math.log(lifts[term])
    return chosen


def fit_logistic(inputs: np.ndarray, toxic: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Coefficients of a logistic model with a slight pull to zero, by Newton's method."""
    theta = np.zeros_like(start)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(inputs @ theta, -30, 30)))
        curve = (inputs * (p * (1 - p) + 1e-6)[:, None]).T @ inputs + 0.1 * np.eye(len(theta))
        step = np.linalg.solve(curve, inputs.T @ (toxic - p) - 0.1 * theta)
        theta = theta + step
        if np.abs(step).max() < 1e-6:
            break
    return theta


def train_toxicity(docs: DataFrame, labels: DataFrame, rules: Rules = Rules()) -> ToxicityModel:
    """Learn the lexicon and the weights from a bounded sample of the labels (doc_id, toxic).

    The lexicon is learned from one half of the sample and the weights from the other, where its terms are no
    surer than on new texts. Null labels are ignored. Labels of one kind only give an empty lexicon.
    """
    sample = bounded_sample(labels.where("toxic is not null"), rules.documents, "toxic")
    texts = sampled_texts(docs, sample).select("text", "toxic", (F.crc32(F.encode("text", "UTF-8")) % 2 == 0).alias("first"))
    texts = texts.checkpoint()
    learning = texts.where("first")
    toxic, others = learning.where("toxic = 1"), learning.where("toxic = 0")
    if toxic.isEmpty() or others.isEmpty():
        return ToxicityModel({}, rules)
    model = ToxicityModel(learn_terms(toxic, others, rules), rules)
    rows = with_finds(texts.where("not first"), model).select("found", "toxic").collect()
    inputs, answers = np.array([row.found for row in rows]), np.array([row.toxic for row in rows])
    if 0 < answers.sum() < len(answers):
        model.coefficients = fit_logistic(inputs, answers, model.coefficients)
    return model


def with_finds(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of `docs` with `found`, the inputs of the score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.found(text) for text in texts], dtype=object)

    return docs.withColumn("found", found("text"))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of `docs` with `score`, the probability that the text is toxic; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(np.array([shared.value.found(text) for text in texts]).reshape(-1, 4)))

    return docs.withColumn("score", score("text"))
