"""The suffix tree and the word frequencies against a plain recursive version, on texts made up for the test."""

import math
import random
from collections import Counter, defaultdict

import pytest

from sparkmart.llm.suffix_tree_lm import score_texts

GAIN, PRIOR, END = 20.0, 8.0, b"\xff"


def plain_model(texts):
    """log10 probability of a word's spelling: contexts are counted one by one in a dictionary."""
    words = Counter(w for t in texts for w in t.split()) + Counter({END: len(texts)})
    spell = lambda w: w if w == END else w + b"\xfe"

    def suffixes(word, i):
        """Contexts at a place, shortest first: one and two bytes, and the whole word so far."""
        past = b"\xff\xff" + word[:i]
        return [(0, b""), (1, past[-1:]), (2, past[-2:])] + ([(3, word[:i])] if i >= 3 else [])

    seen = defaultdict(Counter)
    for word, n in words.items():
        for i, x in enumerate(spell(word)):
            for context in suffixes(spell(word), i):
                seen[context][x] += n

    known = {}

    def prob(contexts, x):
        context = contexts[-1]
        if len(contexts) == 1:
            return (seen[context][x] + PRIOR / 256) / (seen[context].total() + PRIOR)
        counts, total = seen[context], seen[context].total()
        if context not in known:
            known[context] = sum(n * math.log(n / total / prob(contexts[:-1], y)) for y, n in counts.items() if n) > GAIN
        below = prob(contexts[:-1], x)
        return (counts[x] + PRIOR * below) / (total + PRIOR) if known[context] else below

    score = lambda word: sum(math.log10(prob(suffixes(spell(word), i), x)) for i, x in enumerate(spell(word)))
    return words, score, known


def plain_text_model(texts, spelled):
    """log10 probability of a text after its contexts of whole words, which are counted one by one in a dictionary."""
    seen = defaultdict(Counter)
    for text in texts:
        found = text.split() + [END]
        for i, x in enumerate(found):
            for k in range(i):
                seen[tuple(found[k:i])][x] += 1
    states = {}

    def after(context, x):
        """Probability of x after a context whose suffix is a state."""
        counts, total = seen[context], seen[context].total() + PRIOR
        return max(counts[x] - 1, 0) / total + (1 - sum(n - 1 for n in counts.values()) / total) * prob(context[1:], x)

    def prob(context, x):
        return after(context, x) if context else 10 ** spelled(x)

    def is_state(context):
        if context not in states:
            counts = seen.get(context, {})
            states[context] = sum(n * math.log(after(context, x) / prob(context[1:], x)) for x, n in counts.items()) > GAIN
        return states[context]

    def score(text):
        found, total = text.split() + [END], 0.0
        for i, x in enumerate(found):
            k = 0
            while k < i and is_state(tuple(found[i - k - 1 : i])):
                k += 1
            total += math.log10(prob(tuple(found[i - k : i]), x)) if k else spelled(x)
        return total

    return score, states


def test_scores_follow_the_words_before(spark):
    """Made-up texts in which each of three words tells more about the next one."""
    pick = random.Random(5)
    said = lambda x: f"a{x & 1} b{x >> 1 & 1} c{x >> 2} gives{x}"
    texts = [" ".join(said(pick.randrange(8)) for _ in range(12)) for _ in range(150)] + ["a0 b1 c1 gives6", "a0 b1 c1 gives7", None, "gives1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    plain = [(t or "").encode() for t in texts]
    score, states = plain_text_model(plain[:140], plain_model(plain[:140])[1])
    for common in (1 << 18, 1, 50):
        found = {r["id"]: r["score"] for r in score_texts(docs, docs.where("doc_id < 140"), common_words=common).collect()}
        assert found == {i: pytest.approx(score(t)) for i, t in enumerate(plain)}
        assert found[150] > found[151] + 1
    assert max(len(c) for c, keep in states.items() if keep) >= 3


def test_scores_equal_a_plain_model(spark):
    pick = random.Random(4)
    parts = ["inter", "nation", "al", "ity", "over", "view", "ing", "é", "Über", "x"]
    lexicon = ["".join(pick.choices(parts, k=pick.randint(1, 5))) for _ in range(300)]
    texts = [" \n".join(pick.choices(lexicon, weights=range(1, 301), k=pick.randrange(60))) for _ in range(120)] + [None, "", "unseen interviews", "y" * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    lower = lambda t: (t or "").encode().translate(bytes(b + 32 if 65 <= b <= 90 else b for b in range(256)))
    words, score, states = plain_model([lower(t) for t in texts[:100]])
    whole, _ = plain_text_model([lower(t) for t in texts[:100]], score)
    total, scale = words.total(), words.total() + 0.5 * (len(words) + 1)
    for common in (1 << 18, 1, 50):
        for r in score_texts(docs, docs.where("doc_id < 100"), common_words=common).collect():
            found = lower(texts[r["id"]]).split() + [END]
            assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(found), sum(w in words for w in found), total)
            assert r["base_score"] == pytest.approx(sum(math.log10((words[w] + 0.5) / scale) for w in found))
            assert r["score"] == pytest.approx(whole(lower(texts[r["id"]])))
    assert sum(keep for (depth, _), keep in states.items() if depth == 3) > 100 and max(len(c) for (_, c), keep in states.items() if keep) > 12
