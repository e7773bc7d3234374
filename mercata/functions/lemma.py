"""Reduce words to the base form of their verb by a join with a table of forms.

A lexicon is a table ``(form, base)`` of any size. :func:`verb_lexicon` makes one from the verbs below, from
irregular forms, and from the verbs that a collection of texts itself uses; any other table will do as well.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Common English verbs in base form (our own lexicon).
BASE_VERBS = """
accept add agree allow answer appear apply arrive ask attack avoid bake believe belong borrow burn call care
carry cause change check clean close collapse come complete contain continue cook copy cost count cover crash
create cry dance decide delete deliver destroy die download drop earn end enjoy enter escape evacuate expect
explain face fail fall feel fill finish fix flood follow gain grow hate help hope hurry improve include
increase injure join jump kill kiss laugh learn like listen live look love manage marry miss move need offer
open order pass pick plan play post prefer prepare press prevent print promise prove pull push reach realize
receive remember reply report rescue rest return save seem send serve share shop shout sign smile smoke
sound start stay stop study suffer supply survive talk taste test text thank touch travel try turn use vote
wait walk want warn wash watch win wish work worry run sit get put set cut hit swim forget begin
""".split()

# Irregular verb forms and their base form (our own table).
IRREGULAR_FORMS = {
    "am": "be", "is": "be", "are": "be", "was": "be", "were": "be", "been": "be", "being": "be",
    "has": "have", "had": "have", "having": "have", "does": "do", "did": "do", "done": "do",
    "went": "go", "gone": "go", "goes": "go", "got": "get", "gotten": "get", "made": "make",
    "said": "say", "says": "say", "saw": "see", "seen": "see", "took": "take", "taken": "take",
    "came": "come", "knew": "know", "known": "know", "thought": "think", "told": "tell",
    "found": "find", "gave": "give", "given": "give", "felt": "feel", "left": "leave",
    "kept": "keep", "began": "begin", "begun": "begin", "brought": "bring", "bought": "buy",
    "caught": "catch", "taught": "teach", "ran": "run", "sat": "sit", "stood": "stand",
    "won": "win", "wrote": "write", "written": "write", "spoke": "speak", "spoken": "speak",
    "broke": "break", "broken": "break", "burnt": "burn", "fell": "fall", "fallen": "fall",
    "ate": "eat", "eaten": "eat", "drove": "drive", "driven": "drive", "sent": "send",
    "met": "meet", "paid": "pay", "heard": "hear", "held": "hold", "lost": "lose",
    "died": "die", "dying": "die", "lying": "lie", "lay": "lie",
}


def inflect(verbs: DataFrame) -> DataFrame:
    """``form, base, ending`` of every verb of a column ``base``, by the rules of English spelling.

    A verb of one short syllable doubles its last consonant (``planned``); a longer one is given both
    spellings (``travelled``, ``traveled``), since its stress can't be seen.
    """
    v = F.col("base")

    def cut(n: int, ending: str) -> Column:
        return F.concat(v.substr(F.lit(1), F.length(v) - n), F.lit(ending))

    short = v.rlike("^(?:qu|[^aeiou])*[aeiouy][^aeiouwxy]$")
    doubles = v.rlike("[^aeiou][aeiouy][^aeiouwxy]$|^[aeiou][^aeiouwxy]$|qu[aeiou][^aeiouwxy]$")
    y_to_i = v.rlike("[^aeiou]y$")

    def plain_and_doubled(ending: str) -> Column:
        once, twice = F.concat(v, F.lit(ending)), F.concat(v, F.right(v, F.lit(1)), F.lit(ending))
        return F.when(short, F.array(twice)).when(doubles, F.array(once, twice)).otherwise(F.array(once))

    forms = {
        "s": F.array(F.when(short & v.endswith("z"), cut(0, "zes")).when(v.rlike("(?:s|x|z|ch|sh|o)$"), cut(0, "es"))
                     .when(y_to_i, cut(1, "ies")).otherwise(cut(0, "s"))),
        "ed": F.when(v.endswith("e"), F.array(cut(0, "d"))).when(y_to_i, F.array(cut(1, "ied"))).otherwise(plain_and_doubled("ed")),
        "ing": F.when(v.endswith("ie"), F.array(cut(2, "ying"))).when(v.rlike(".[^eoy]e$"), F.array(cut(1, "ing")))
        .when(v.endswith("e"), F.array(cut(0, "ing"))).otherwise(plain_and_doubled("ing"))}
    return reduce(DataFrame.unionByName, [verbs.select(F.explode(f).alias("form"), "base", F.lit(e).alias("ending"))
                                          for e, f in forms.items()])


def verbs_in_use(words: DataFrame) -> DataFrame:
    """Verbs (``base``) among the values of a column ``word``.

    A word of three or more letters counts as a verb if its forms in -ed and in -ing are there too.
    """
    words = words.select("word").where("word is not null").distinct()
    stem = F.regexp_extract("word", "^(.*[aeiouy].*)ing$", 1)
    bases = words.select(F.explode(F.array(stem, F.concat(stem, F.lit("e")), F.regexp_replace(stem, r"(.)\1$", "$1"),
                                           F.regexp_replace(stem, "y$", "ie"))).alias("base")) \
        .where(F.length("base") >= 3).distinct().join(words.withColumnRenamed("word", "base"), "base", "left_semi")
    return inflect(bases).join(words.withColumnRenamed("word", "form"), "form", "left_semi").groupBy("base") \
        .agg(F.collect_set("ending").alias("endings")).where(F.array_contains("endings", "ed") & F.array_contains("endings", "ing")) \
        .select("base")


def verb_lexicon(spark: SparkSession, words: DataFrame | None = None) -> DataFrame:
    """``form, base`` with each form once: the verbs above and, if given, the verbs used among ``words``.

    Irregular forms go first, then verbs that are their own base form, then the longer base.
    """
    irregular = spark.createDataFrame(list(IRREGULAR_FORMS.items()), "form string, base string")
    verbs = spark.createDataFrame([(v,) for v in sorted({*BASE_VERBS, *IRREGULAR_FORMS.values()})], "base string")
    if words is not None:
        verbs = verbs.unionByName(verbs_in_use(words)).distinct()
    # irregular verbs have no past in -ed: a seed is not something seen
    regular = inflect(verbs).where((F.col("ending") != "ed") | ~F.col("base").isin(*set(IRREGULAR_FORMS.values())))
    ranked = [irregular.withColumn("rank", F.lit(0)), verbs.select(F.col("base").alias("form"), "base", F.lit(1).alias("rank")),
              regular.select("form", "base", F.lit(2).alias("rank"))]
    return reduce(DataFrame.unionByName, ranked).groupBy("form") \
        .agg(F.min(F.struct("rank", -F.length("base"), "base"))["base"].alias("base"))


def lemmatize(df: DataFrame, tokens: str, lexicon: DataFrame) -> DataFrame:
    """``df`` with every word of the list ``tokens`` replaced by its base form in ``lexicon``, if it has one.

    ``lexicon`` holds each ``form`` once. Equal lists are looked up once; a null stays null, and rows keep
    all their columns.
    """
    keyed = df.withColumn("_list", F.sha2(F.to_json(tokens), 256))
    words = keyed.select("_list", F.col(tokens).alias("_words")).dropDuplicates(["_list"]) \
        .select("_list", F.posexplode("_words").alias("_at", "form"))
    based = words.join(lexicon.select("form", "base"), "form", "left").groupBy("_list") \
        .agg(F.array_sort(F.collect_list(F.struct("_at", F.coalesce("base", "form").alias("word"))))["word"].alias("_based"))
    return keyed.join(based, "_list", "left").withColumn(tokens, F.coalesce("_based", tokens)).select(*df.columns)
