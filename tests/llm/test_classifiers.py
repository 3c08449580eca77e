import numpy as np

from tablekit.llm import jobs, toxicity
from tablekit.llm.language import fit as fit_language
from tablekit.llm.language import LanguageModel, fit_sample, forward_backward, identify_languages
from tablekit.llm.toxicity import fit_sample as fit_toxicity
from tablekit.llm.toxicity import BITS, fit, spread_sample, toxicity_scores


def test_held_out_languages(spark, data_dir):
    found = jobs.document_languages(spark, f"{data_dir}/sf0.01")
    truth = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert len(rows) > 200 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_forward_backward_equals_all_paths():
    random = np.random.default_rng(4)
    scores, transitions = random.normal(size=(7, 3)), random.normal(size=(3, 3))
    starts, sizes = np.array([0, 2]), np.array([2, 5])
    forward, backward, _ = forward_backward(scores, transitions, starts, sizes)
    belief = forward * backward
    belief /= belief.sum(axis=1, keepdims=True)
    for start, size in zip(starts, sizes, strict=True):
        total = np.zeros((size, 3))
        for path in np.ndindex(*[3] * size):
            weight = sum(scores[start + i, k] for i, k in enumerate(path)) + sum(transitions[a, b] for a, b in zip(path[:-1], path[1:], strict=True))
            for i, k in enumerate(path):
                total[i, k] += np.exp(weight)
        np.testing.assert_allclose(belief[start:start + size], total / total.sum(axis=1, keepdims=True))


def test_mixed_and_odd_texts(spark):
    one, two = "alo belo celo delo " * 20, "wurt xurt yurt zurt " * 20
    model = fit_language([(one, "aa"), (two, "zz")] * 5, steps=40)
    rows = [(1, one), (2, two * 2 + one), (3, None), (4, "12 ... !"), (5, ""), (5, "belo"), (None, "yurt " * 5000)]
    docs = spark.createDataFrame([(*r, "zz") for r in rows], "doc_id long, text string, lang_pred string")
    found = identify_languages(docs, model).collect()
    assert [r.lang_pred for r in sorted(found, key=lambda r: (r.doc_id or 9, r.lang_pred))] == ["aa", "zz", "und", "und", "aa", "und", "zz"]
    assert abs(next(r.score for r in found if r.doc_id == 2) - 2 / 3) < 0.05
    assert identify_languages(docs.limit(0), model).count() == 0
    empty = fit_sample(spark.createDataFrame([(None, "aa"), ("x", None)], "text string, lang string"))
    assert isinstance(empty, LanguageModel) and {r.lang_pred for r in identify_languages(docs, empty).collect()} == {"und"}


def test_toxicity(spark, prose):
    """Made-up texts; a few invented words stand for insults."""
    insults = ["grobnik", "grobnar", "fleuz"]
    texts = [prose(80, n) for n in range(800)]
    rows = [(n, f"{t} {insults[n % 3]} {t[:50]}" if n % 4 == 0 else t, int(n % 4 == 0)) for n, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.where("doc_id < 600"))
    scores = {r.doc_id: r for r in toxicity_scores(docs, model).collect()}
    assert np.mean([scores[n].predicted == rows[n][2] for n in range(600, 800)]) >= 0.98
    odd = spark.createDataFrame([(1, None, 1), (1, "", 0), (None, "grobnik!", None), (2, "x", 1)], docs.schema)
    assert all(0 <= r.score <= 1 for r in toxicity_scores(odd, model).collect())
    assert toxicity_scores(odd.limit(0), model).count() == 0
    blank = fit_toxicity(odd.limit(0))
    assert {r.score for r in toxicity_scores(odd, blank).collect()} == {0.5}


def test_training_equals_a_plain_loop(prose):
    rows = [(prose(30, n) + (" fleuz" if n % 3 == 0 else ""), int(n % 3 == 0)) for n in range(120)]
    slots = [s.tolist() for s in toxicity._slots([t for t, _ in rows])]
    alpha, beta, l1, l2, z, n = 0.3, 1.0, 2.0, 1.0, {}, {}

    def weight(i):
        if i != "bias" and abs(z.get(i, 0)) <= l1:
            return 0.0
        at = z.get(i, 0)
        shrunk = at if i == "bias" else at - np.sign(at) * l1
        return -shrunk / ((beta + n.get(i, 0) ** 0.5) / alpha + l2)

    order = np.random.Generator(np.random.PCG64(7))
    for _ in range(3):
        for row in order.permutation(len(rows)):
            active = [*slots[row], "bias"]
            w = {i: weight(i) for i in active}
            error = 1 / (1 + np.exp(-sum(w.values()))) - rows[row][1]
            for i in active:
                old = n.get(i, 0)
                n[i] = old + error**2
                z[i] = z.get(i, 0) + error - (n[i] ** 0.5 - old**0.5) / alpha * w[i]
    model = fit(rows)
    want = {i: weight(i) for i in z if i != "bias" and weight(i)}
    assert dict(zip(model.slots.tolist(), model.weights, strict=True)).keys() == want.keys() and max(want) < 1 << BITS
    np.testing.assert_allclose(model.weights, [want[i] for i in model.slots])
    np.testing.assert_allclose(model.bias, weight("bias"))


def test_sample_of_many_copies_stays_below_its_bound(spark):
    rows = spark.range(50_000).selectExpr("id", "IF(id % 3 = 0, 'copy', string(id)) AS text")
    assert 300 < spread_sample(rows, 500).count() <= 500
    assert spread_sample(rows.limit(400), 500).count() == 400
