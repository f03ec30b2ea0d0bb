from pyspark.sql import functions as F

from kilowave.llm import language
from tests.llm.samples import documents


def test_held_out_accuracy(spark):
    docs = documents(spark, 120)
    held = language.held_out(F.col("doc_id"))
    model = language.train(docs.where(~held), per_language=30)
    found = language.identify_language(docs.where(held), model).join(docs, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count() > 10
    assert found.where("score < 0 OR score > 1").count() == 0


def test_texts_without_letters_are_undetermined(spark):
    model = language.train(documents(spark, 12))
    names, scores = model.predict([None, "", "12 !?", "und"])
    assert names[:3] == ["und"] * 3 and list(scores[:3]) == [0, 0, 0] and names[3] in model.languages
