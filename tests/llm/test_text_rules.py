"""Secrets, quality rules and the models on small made-up texts; held-out accuracy on the sample tables."""

from __future__ import annotations

import base64
import json
import re
from collections import Counter

import numpy as np
import pytest

from customer_value.llm import divergence_rules, language_id, line_quality, secrets_scan, toxicity
from customer_value.llm.tables import LABELS, read_table

from .corpus import ODD_TEXTS, documents, prose

# All credentials below are made up for the test.
INNER = bytes([0x02, 0x01, 0x00, 0x04, 0x1C]) + bytes(range(28))
KEY = base64.b64encode(bytes([0x30, len(INNER)]) + INNER).decode()
TOKEN = ".".join(base64.urlsafe_b64encode(x).decode().rstrip("=") for x in (json.dumps({"alg": "HS256"}).encode(), b'{"sub": 1}', b"0123456789"))


def test_encoded_secrets_need_their_structure():
    kinds = lambda text: [secrets_scan.KINDS[s.kind] for s in secrets_scan.secret_spans(text)]
    assert kinds(f"see {KEY} here") == ["encoded_key"]
    assert kinds(f"see {KEY[::-1]} here") == []
    assert kinds(f"-----BEGIN PRIVATE KEY-----\n{KEY}\n-----END PRIVATE KEY-----")[0] == "key_block"
    assert kinds(f"Bearer {TOKEN}") == ["signed_token"]
    assert kinds("Bearer eyJhbGxx.eyJhbGxx.abc") == []
    assert kinds("PassWord: 'abcdef' token=abc AKIA" + "A1" * 8 + " " + "0f" * 12) == ["assign", "access", "hex"]
    assert secrets_scan.redacted(f"a {KEY} b") == "a [secret] b"


def test_key_blocks_in_json_and_with_headers():
    folded = "\n".join(KEY[i : i + 16] for i in range(0, len(KEY), 16))
    block = f"-----BEGIN RSA PRIVATE KEY-----\n{folded}\n-----END RSA PRIVATE KEY-----"
    cipher = base64.b64encode(bytes(range(64))).decode()
    headed = block.replace("KEY-----\n", "KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n", 1).replace(folded, cipher)
    for text in (block, json.dumps({"key": block}), block.replace("\n", "\r\n"), headed, json.dumps(headed)):
        assert secrets_scan.redacted(f"a {text} b").count("[secret]") == 1 and "PRIVATE" not in secrets_scan.redacted(text)
    for text in (block.replace(folded, folded[::-1]), headed.replace(cipher, "no key is here"), block.replace("-----END", "")):
        assert "PRIVATE" in secrets_scan.redacted(text)


def test_secrets_of_odd_texts(spark):
    rows = secrets_scan.find_secrets(documents(spark, [*ODD_TEXTS, "é secret=123456"], extra=True)).collect()
    assert [r.spans for r in sorted(rows)] == [""] * len(ODD_TEXTS) + ["assign:2:15"]
    clean = secrets_scan.redact_secrets(documents(spark, [None, "é secret=123456"], extra=True))
    assert [(r.text, r.n_chars) for r in clean.orderBy("doc_id").collect()] == [(None, 0), ("é [secret]", 10)]


def counts_by_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_rule_counts_equal_brute_force(spark):
    texts = [*ODD_TEXTS, "a b c a b c a", "x x x x", "# a|b\n# a|b\n\n\n", "é ü \x0b b", *[prose(s, 200, 3) for s in range(5)]]
    rows = divergence_rules.judge_quality(documents(spark, texts, extra=True)).collect()
    for r in rows:
        assert tuple(r[1:6]) == counts_by_force(texts[r.doc_id] or "")
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed)
    assert divergence_rules.judge_quality(documents(spark, [])).count() == 0


def test_texts_of_a_rare_language_are_compared_with_their_own(spark):
    draw = np.random.default_rng(5)
    text = lambda common: " ".join(draw.choice([*common.split() * 8, *prose(1, 40).split()], 200))
    rows = [(i, text("the of and to in"), "en") for i in range(300)]
    rows += [(300, text("og det er ikke"), "da"), (301, text("og det er ikke"), "da"), (302, text("og det er ikke"), None), (303, text("% % | #"), "en")]
    kept = {r.doc_id: r.kept for r in divergence_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert [kept[i] for i in (0, 300, 301, 302, 303)] == [True, True, True, True, False]


def test_verdicts_do_not_depend_on_other_languages(spark):
    draw = np.random.default_rng(5)
    text = lambda common: " ".join(draw.choice([*common.split() * 8, *prose(1, 40).split()], 200))
    english = [(i, text("the of and to in"), "en") for i in range(100)]
    odd = [(100, text("le et les des est"), "en"), (101, " ".join(["% %%", "| #x"] * 5 + [*map(str, range(300))]), "zz")]
    french = [(200 + i, text("le et les des est"), "fr") for i in range(40)]
    verdicts = []
    for rows in (english + odd, english + odd + french[:1], english + odd + french):
        judged = divergence_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
        verdicts.append({r.doc_id: (r.kept, r.character_distance is None) for r in judged.collect() if r.doc_id < 200})
    assert verdicts[0] == verdicts[1] == verdicts[2]
    assert verdicts[0][100] == (False, False) and verdicts[0][101] == (True, True)  # the only text of its language is not judged


def test_jensen_shannon_distance(spark):
    from pyspark.sql import functions as F

    p, q = [0.5, 0.25, 0.25, 0.0], [0.1, 0.2, 0.3, 0.4]
    m = np.add(p, q) / 2
    entropy = lambda x: -sum(v * np.log2(v) for v in x if v)
    row = spark.range(1).select(divergence_rules.jensen_shannon_distance(F.array(*map(F.lit, p)), F.array(*map(F.lit, q)))).first()
    assert row[0] == pytest.approx(np.sqrt(entropy(m) - (entropy(p) + entropy(q)) / 2))


def test_automaton_accepts_one_edit():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    words = ["idle", "idol", "idler", "ridle", "ide", "dile", "", "i", "idlers", "iidle"]
    for word in words:
        for other in words:
            automaton = toxicity.LevenshteinAutomaton(word)
            state = automaton.start()
            for letter in other:
                state = automaton.step(state, letter)
            assert (automaton.accepted(state) is not None) == (distance(word, other) <= 1), (word, other)


def test_lexicon_finds_misspelled_terms_and_quotation():
    matches = toxicity.WordMatches(toxicity.Lexicon({"scoundrel": 3.0, "oaf": 2.0}))
    assert matches["Scoundrel,"] == (3.0, True)
    assert matches["scoundrl"] == matches["sc0undrel"] == matches["scoundrels"] == (3.0, False)
    assert matches["oat"] is None and matches["scndrel"] is None
    direct, quoted = (toxicity.text_features(t, matches) for t in ("you utter scoundrel", 'he wrote "scoundrel" there'))
    assert direct[1] > 0 == direct[2] and quoted[2] > 0 == quoted[1]


def test_marginals_equal_the_sum_over_all_labelings():
    scores, change = np.array([0.3, -1.0, 2.0, 0.5]), np.array([[0.7, -0.2], [0.1, 0.4]])
    total = good = 0.0
    for code in range(16):
        y = [code >> k & 1 for k in range(4)]
        weight = np.exp(np.dot(scores, y) + sum(change[a, b] for a, b in zip(y, y[1:])))
        total, good = total + weight, good + weight * np.array(y)
    both, _ = line_quality.good_marginals(np.tile(scores, 2), np.array([4, 4]), change)
    assert both == pytest.approx(np.tile(good / total, 2))


@pytest.mark.parametrize(
    ("job", "label", "least"),
    [(line_quality.document_quality, "quality", 0.97), (toxicity.document_toxicity, "toxic", 0.95)],
)
def test_held_out_labels(spark, sf001, job, label, least):
    rows = job(spark, sf001).where("held_out").join(read_table(spark, sf001, LABELS), "doc_id").collect()
    assert len(rows) > 50 and np.mean([r.predicted == r[label] for r in rows]) >= least


def test_held_out_languages(spark, sf001):
    documents_table = read_table(spark, sf001, "documents").select("doc_id", "lang")
    rows = language_id.document_languages(spark, sf001).where("held_out").join(documents_table, "doc_id").collect()
    assert len(rows) > 100 and np.mean([r.lang_pred == r.lang for r in rows]) >= 0.98


def test_models_take_odd_texts(spark):
    table = documents(spark, [*ODD_TEXTS, "123 ..."], extra=True)
    texts, labels = [prose(s) for s in range(30)] + ["% % % % %"] * 30, [1] * 30 + [0] * 30
    quality = line_quality.train(texts, labels)
    toxic = toxicity.train(texts, labels)
    model = language_id.train(texts, ["en"] * 30 + ["xx"] * 30)
    for scored in (line_quality.score_quality(table, quality), toxicity.score_toxicity(table, toxic)):
        assert all(0 <= r.score <= 1 for r in scored.collect()) and scored.count() == len(ODD_TEXTS) + 1
    languages = [r.lang_pred for r in sorted(language_id.identify_languages(table, model).collect())]
    assert languages[:3] == ["und"] * 3 and languages[-1] == "und" and "und" not in languages[3:-1]
    assert line_quality.good_documents(table, quality).columns == table.columns
    assert line_quality.train([], []).scores(["", "a"]).shape == (2,)
    assert toxicity.train([], []).weights.shape == (8,)
