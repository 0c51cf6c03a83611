"""Token counts that follow edits without encoding the text again.

A text's words (the pieces that byte-pair encoding treats separately) are kept in a
segment tree: a leaf holds the lengths and token counts of some words, an inner node the
sums below it. An edit splits again only from the words that could see it to the first old
word border behind it, and corrects the sums above the leaves it touched.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from pairclass.llm.byte_pairs import NO_MERGE, SPLIT, Vocabulary, replay
from pairclass.llm.shingles import blocks

#: Words in a leaf when a tree is built.
LEAF_WORDS = 64
#: How far behind its end a word's pattern may look (as in ``'re``, which begins like a lone ``'``).
LOOK_AHEAD = 3
#: Most new words, and bytes in each, that are encoded one by one: an edit makes few and short ones.
FEW_WORDS, SHORT_WORD = 16, 32
EDIT = "array<struct<at int, removed int, inserted string>>"


def short_count(word: bytes, ranks: dict[bytes, int]) -> int:
    """Token count of one short word: of its pairs, the leftmost of the lowest rank is joined until none can be."""
    parts = [word[i:i + 1] for i in range(len(word))]
    while len(parts) > 1:
        joined = [ranks.get(a + b, NO_MERGE) for a, b in zip(parts, parts[1:])]
        lowest = min(joined)
        if lowest == NO_MERGE:
            break
        at = joined.index(lowest)
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return len(parts)


class WordCounts(dict):
    """Token count of each word, encoded when first asked for."""

    def __init__(self, vocabulary: Vocabulary, most: int = 400_000):
        super().__init__()
        self.vocabulary, self.most = vocabulary, most

    def of(self, words: list[str]) -> list[int]:
        try:
            return [self[w] for w in words]
        except KeyError:
            fresh = list({w for w in words if w not in self})
        if fresh:
            if len(self) > self.most:
                self.clear()
                fresh = list(set(words))
            data = [w.encode("utf-8", "surrogatepass") for w in fresh]
            if len(data) <= FEW_WORDS and max(map(len, data)) <= SHORT_WORD:
                found = [short_count(w, self.vocabulary.tokens) for w in data]
            else:
                found = replay(data, self.vocabulary)[1].tolist()
            self.update(zip(fresh, found))
        return [self[w] for w in words]


class TokenTree:
    """The words of one text by length and token count, with sums over segments."""

    def __init__(self, text: str, counts: WordCounts, pattern: str = SPLIT, words: list[str] | None = None):
        self.text, self.counts, self.match = text, counts, regex.compile(pattern).match
        words = regex.compile(pattern).findall(text) if words is None else words
        lengths, tokens = list(map(len, words)), counts.of(words)
        cuts = range(0, max(len(words), 1), LEAF_WORDS)
        self.leaves = [(lengths[i:i + LEAF_WORDS], tokens[i:i + LEAF_WORDS]) for i in cuts]
        self.width = 1 << (len(self.leaves) - 1).bit_length()
        self.sums = [(0, 0)] * (2 * self.width)
        for i, leaf in enumerate(self.leaves):
            self.sums[self.width + i] = (sum(leaf[0]), sum(leaf[1]))
        for node in range(self.width - 1, 0, -1):
            self._add(node)
        self.encoded = len(words)

    def _add(self, node: int) -> None:
        (a, b), (c, d) = self.sums[2 * node], self.sums[2 * node + 1]
        self.sums[node] = (a + c, b + d)

    @property
    def tokens(self) -> int:
        return self.sums[1][1]

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at`` (the last one if it is behind the text), and where the leaf begins."""
        node, begin = 1, 0
        while node < self.width:
            node *= 2
            if at - begin >= self.sums[node][0] and self.sums[node + 1][0]:
                begin += self.sums[node][0]
                node += 1
        return node - self.width, begin

    def edit(self, at: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``at`` on; both are clipped to the text."""
        at = min(max(at, 0), len(self.text))
        removed = min(max(removed, 0), len(self.text) - at)
        shift = len(inserted) - removed
        text = self.text[:at] + inserted + self.text[at + removed:]

        # the first word that ends close enough to the edit to be changed by it
        first, begin = self.find(max(at - LOOK_AHEAD, 0))
        while first and begin > at - LOOK_AHEAD:
            first -= 1
            begin -= self.sums[self.width + first][0]
        lengths = self.leaves[first][0]
        kept, start = 0, begin
        while kept < len(lengths) and start + lengths[kept] + LOOK_AHEAD <= at:
            start += lengths[kept]
            kept += 1
        # old word borders, leaf by leaf, until a new border behind the edit meets one
        leaf, place, old = first, kept, start
        words, position = [], start
        while True:
            while old + shift < position or old < at + removed:
                while place == len(self.leaves[leaf][0]) and leaf + 1 < len(self.leaves):
                    leaf, place = leaf + 1, 0
                if place == len(self.leaves[leaf][0]):
                    break
                old += self.leaves[leaf][0][place]
                place += 1
            if position == old + shift and old >= at + removed or position >= len(text):
                break
            word = self.match(text, position)[0]
            words.append(word)
            position += len(word)
        tail = tuple(part[place:] for part in self.leaves[leaf])
        head = tuple(part[:kept] for part in self.leaves[first])
        fresh = list(map(len, words)), self.counts.of(words)
        for i in range(first, leaf + 1):
            self.leaves[i] = ([], [])
        self.leaves[first] = tuple(h + n + (t if first == leaf else []) for h, n, t in zip(head, fresh, tail))
        if first != leaf:
            self.leaves[leaf] = tail
        nodes = set(range(self.width + first, self.width + leaf + 1))
        for node in nodes:
            lengths, tokens = self.leaves[node - self.width]
            self.sums[node] = (sum(lengths), sum(tokens))
        while nodes := {node // 2 for node in nodes if node > 1}:
            for node in nodes:
                self._add(node)
        self.text = text
        self.encoded += len(words)


def count_edited(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count the tokens of texts before and after their edits.

    ``docs`` has ``doc_id``, ``text`` and ``edits`` (see ``EDIT``), which apply one after the
    other; positions are in characters. Returns ``doc_id``, ``tokens_before``,
    ``tokens_after``, ``words`` (of the text at first), ``words_encoded`` (again, for the
    edits) and the edited ``text``. Null texts count as empty, null edits as none, null
    parts of an edit as 0 or nothing. Repeated rows are kept; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = WordCounts(shared.value)
        for batch in batches:
            all_texts = [text or "" for text in batch.column("text").to_pylist()]
            for cut in blocks(all_texts, 1 << 20):
                part, texts = batch.slice(cut.start, cut.stop - cut.start), all_texts[cut]
                split = regex.compile(SPLIT).findall
                split_texts = [split(text) for text in texts]
                counts.of([word for words in split_texts for word in words])  # the words of many texts together
                rows = []
                for text, split_text, edits in zip(texts, split_texts, part.column("edits").to_pylist()):
                    tree = TokenTree(text, counts, words=split_text)
                    before, words = tree.tokens, tree.encoded
                    for edit in edits or ():
                        if edit is not None:
                            tree.edit(edit["at"] or 0, edit["removed"] or 0, edit["inserted"] or "")
                    rows.append((before, tree.tokens, words, tree.encoded - words, tree.text))
                numbers = list(zip(*rows))
                names = ("tokens_before", "tokens_after", "words", "words_encoded")
                yield pa.record_batch({"doc_id": part.column("doc_id")} | {n: pa.array(v, pa.int64()) for n, v in zip(names, numbers)} | {"text": pa.array(numbers[4], pa.string())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "edits").mapInArrow(run, f"doc_id {kind}, tokens_before long, tokens_after long, words long, words_encoded long, text string")
