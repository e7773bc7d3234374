"""Base forms of verbs by rule, by a lexicon table, and by what the texts use. All words are made up for the test."""

from mercata.functions.lemma import inflect, lemmatize, verb_lexicon, verbs_in_use


def lists(spark, *rows):
    return spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "id int, t array<string>")


def test_known_and_irregular_verbs(spark):
    df = lists(spark, ["was", "running", "stopped", "tries", "loves", "cats", "dying", "seed", "being", "running"], [], None, [None, "ran"])
    df = df.unionAll(df.where("id = 3"))
    found = lemmatize(df, "t", verb_lexicon(spark)).orderBy("id").collect()
    assert [r.t for r in found] == [["be", "run", "stop", "try", "love", "cats", "die", "seed", "be", "run"], [], None,
                                    [None, "run"], [None, "run"]]


def test_spelling_rules(spark):
    verbs = spark.createDataFrame([(v,) for v in ("plan", "plane", "quiz", "visit", "mix", "tie", "free", "obey", "rely", "add")], "base string")
    forms = {}
    for r in inflect(verbs).collect():
        forms.setdefault(r.base, set()).add(r.form)
    assert forms == {
        "plan": {"plans", "planned", "planning"}, "plane": {"planes", "planed", "planing"},
        "quiz": {"quizzes", "quizzed", "quizzing"}, "visit": {"visits", "visited", "visiting", "visitted", "visitting"},
        "mix": {"mixes", "mixed", "mixing"}, "tie": {"ties", "tied", "tying"}, "free": {"frees", "freed", "freeing"},
        "obey": {"obeys", "obeyed", "obeying"}, "rely": {"relies", "relied", "relying"}, "add": {"adds", "added", "adding"}}


def test_verbs_are_learnt_from_the_texts(spark):
    words = "tweak tweaked tweaking grill grilling blur blurred blurring juggle juggled juggling ring bed being untie untied untying".split()
    table = spark.createDataFrame([(w,) for w in [*words, *words, None]], "word string")
    assert {r.base for r in verbs_in_use(table).collect()} == {"tweak", "blur", "juggle", "untie"}
    df = lists(spark, ["tweaks", "blurring", "juggled", "grilling", "walked"])
    assert lemmatize(df, "t", verb_lexicon(spark, table)).first().t == ["tweak", "blur", "juggle", "grilling", "walk"]


def test_a_lexicon_of_many_forms(spark):
    lexicon = spark.range(200_000).selectExpr("concat('w', id, 'en') as form", "concat('w', id) as base")
    df = spark.range(3000).selectExpr("id", "array(concat('w', id * 60, 'en'), 'other', concat('w', id)) as t")
    for r in lemmatize(df, "t", lexicon).collect():
        assert r.t == [f"w{r.id * 60}", "other", f"w{r.id}"]
