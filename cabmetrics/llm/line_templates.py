"""Drop lines that follow a template which recurs across documents.

Lines are parsed by a tree of fixed depth, as logs are: first by their number of
tokens, then by their leading tokens, where tokens with digits count as
variable.  In a leaf, the rest of a line is compared in up to eight parts (of one token
in short lines).  Two lines share a template if they agree in most parts, whatever
other lines hold, so more copies of a line never bring a dropped one back.  Tokens with
digits take up part of what may differ.  Lines with too many of them, such as rows of
numeric tables, hold data rather than a template and are compared by their full text.  The
first document with a template keeps its lines; the others lose theirs.  A line is only
dropped for one that stays, so chains of ever less similar lines lose no text.
Short lines, such as copyright notes and menu entries, are compared by their full
text, and recur only if several documents hold them, as short lines also meet by chance.

Lines are not compared pair by pair.  Each gets a key for every choice of parts that may
differ, made of the parts left over; lines that agree in enough parts have a key
in common.  All steps are DataFrame operations, and only hashes of lines are
shuffled to find the templates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmetrics.llm.tables import spare_name, stored

VARIABLE = "<*>"
PARTS = 8
SALTS = 8


def _parsed_lines(docs: DataFrame, depth: int, least_tokens: int, constant: float) -> DataFrame:
    """``doc_id, pos, leaf, form_id, differ, parts`` of each line that is not blank.

    ``differ`` is how many of the ``parts`` may differ, once tokens with digits are counted.
    ``leaf`` is NULL for short lines, whose ``form_id`` stands for their full text.  Lines made
    of numbers have a leaf for each text.  Both kinds have no parts.  All texts are hashed.
    """
    line = F.btrim("line", F.lit(" \t\r"))
    form = F.when(F.col("line").rlike("[0-9]"), F.regexp_replace(line, r"(?<!\S)[^\s0-9]*+[0-9]\S*+", VARIABLE)).otherwise(line)
    numbers = F.when(F.col("form") != F.col("line"), F.size(F.filter("tokens", lambda t: t == VARIABLE)) / F.size("tokens"))
    short = F.size("tokens") < max(least_tokens, depth + 1)
    data = F.col("numbers") > 1 - constant + 1e-9
    rest = F.size("tokens") - depth
    step = F.ceil(rest / PARTS).cast("int")
    parts = F.transform(F.sequence(F.lit(0), F.ceil(rest / step).cast("int") - 1),
                        lambda i: F.hash(i, F.slice("tokens", i * step + depth + 1, step)))
    return (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
            .select("doc_id", "pos", line.alias("line"), form.alias("form"), F.split(form, " ").alias("tokens"))
            .where("line != ''")
            .withColumn("numbers", F.coalesce(numbers, F.lit(0.0)))
            .select("doc_id", "pos", "numbers",
                    F.when(short, None).when(data, F.xxhash64("line"))
                    .otherwise(F.xxhash64(F.size("tokens"), F.slice("tokens", 1, depth))).alias("leaf"),
                    F.xxhash64(F.when(short | data, F.col("line")).otherwise(F.col("form"))).alias("form_id"),
                    F.when(~(short | data), parts).alias("parts"))
            .select("doc_id", "pos", "leaf", "form_id",
                    F.floor(F.size("parts") * (1 - constant - F.col("numbers")) + 1e-9).cast("int").alias("differ"), "parts"))


def _keys() -> Column:
    """One hash of ``leaf`` and the remaining ``parts`` for every way to leave out up to ``differ`` parts."""
    start = F.array(F.struct(F.col("leaf").alias("key"), F.col("differ").alias("left")))

    def add(keys: Column, part: Column) -> Column:
        return F.concat(
            F.transform(keys, lambda k: F.struct(k["key"].bitwiseXOR(F.xxhash64(part)).alias("key"), k["left"].alias("left"))),
            F.transform(F.filter(keys, lambda k: k["left"] > 0),
                        lambda k: F.struct(k["key"].alias("key"), (k["left"] - 1).alias("left"))))

    return F.aggregate("parts", start, add, lambda keys: keys["key"])


def recurring_short_lines(lines: DataFrame, least_documents: int) -> DataFrame:
    """``form_id, first``: short lines that enough documents hold, and the first of these."""
    return (lines.where("leaf IS NULL").select("form_id", "doc_id").distinct()
            .groupBy("form_id").agg(F.min("doc_id").alias("first"), F.count("doc_id").alias("n"))
            .where(F.col("n") >= least_documents).select("form_id", "first"))


def recurring_forms(lines: DataFrame) -> DataFrame:
    """``form_id, first``: forms whose template occurs in several documents, and the first of these."""
    # one row per form, so that a very common line weighs no more than others from here on
    forms = (lines.where("leaf IS NOT NULL").groupBy("leaf", "form_id", "differ", "parts")
             .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")))
    exact = forms.where("first < last").select("form_id", "first")
    # only leaves that several documents reach with different lines can hold wider templates
    open_leaves = (forms.groupBy("leaf").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.count("*").alias("n"))
                   .where("first < last AND n > 1").select("leaf"))
    keyed = (forms.join(open_leaves, "leaf", "left_semi")
             .select("form_id", F.col("first").alias("own"), F.explode(_keys()).alias("key")))
    keyed = stored(lines.sparkSession, keyed, "line-keys")
    shared = keyed.groupBy("key").agg(F.min("own").alias("least"), F.max("own").alias("most")).where("least < most")
    similar = similar_to_kept(stored(lines.sparkSession, keyed.join(shared.select("key"), "key", "left_semi"), "shared-line-keys"))
    return exact.unionByName(similar).groupBy("form_id").agg(F.min("first").alias("first"))


def similar_to_kept(keyed: DataFrame) -> DataFrame:
    """``form_id, first``: forms that share a key with an earlier form that stays, and that form's document.

    ``keyed`` has ``form_id, own, key``, where ``own`` is the form's first document.
    A form stays if no earlier one with a key of its own stays.  In each round,
    those stay that have only undecided forms after them, and drop what is similar
    to them; the next round decides on the rest.  So what a dropped form resembles
    is never dropped on its account.
    """
    spark, found = keyed.sparkSession, []
    while not keyed.isEmpty():
        earliest = keyed.groupBy("key").agg(F.min("own").alias("least"))
        stays = stored(spark, keyed.join(earliest, "key").groupBy("form_id").agg(F.bool_and(F.col("least") == F.col("own")).alias("stays"))
                       .where("stays").select("form_id"), "kept-forms")
        kept = keyed.join(stays, "form_id", "left_semi").groupBy("key").agg(F.min("own").alias("first"))
        dropped = stored(spark, keyed.join(kept, "key").where("first < own").groupBy("form_id").agg(F.min("first").alias("first")), "dropped-forms")
        found.append(dropped)
        decided = stays.unionByName(dropped.select("form_id"))
        keyed = stored(spark, keyed.join(decided, "form_id", "left_anti"), "open-forms")
    return reduce(DataFrame.unionByName, found, keyed.select("form_id", F.col("own").alias("first")))


def drop_recurring_lines(docs: DataFrame, depth: int = 4, least_tokens: int = 5, constant: float = 0.75,
                         short_documents: int = 3) -> DataFrame:
    """``docs`` without lines whose template an earlier document holds; adds ``n_dropped``.

    ``docs`` has ``doc_id`` and ``text``; "earlier" means a smaller ``doc_id``.
    One row per input row, other columns unchanged.  Lines of fewer than
    ``least_tokens`` tokens are dropped if at least ``short_documents`` documents hold the same
    text.  Blank lines stay, as do repeats within one document.  ``constant`` is the least share
    of a line that must agree; parts that differ and tokens with digits count against it.
    NULL stays NULL; a text whose lines are all dropped becomes empty.
    """
    lines = stored(docs.sparkSession, _parsed_lines(docs, depth, least_tokens, constant), "lines")
    recurring = recurring_forms(lines).unionByName(recurring_short_lines(lines, short_documents))
    # a very common line is dealt over several tasks
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt")
    recurring = recurring.select("form_id", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    at, flag = spare_name(docs, "_gone"), spare_name(docs, "_flags")
    gone = (lines.select("doc_id", "pos", "form_id", salt).join(recurring, ["form_id", "salt"])
            .where("doc_id > first").groupBy("doc_id")
            .agg(F.array_sort(F.collect_set("pos")).alias(at)))
    # one flag per line up to the last dropped one, made in one pass over the positions
    flags = F.flatten(F.transform(at, lambda pos, i: F.concat(
        F.array_repeat(F.lit(False), pos - F.when(i > 0, F.get(at, i - 1)).otherwise(-1) - 1), F.array(F.lit(True)))))
    marked = docs.drop("n_dropped").join(gone, "doc_id", "left").withColumn(flag, flags)
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.coalesce(F.get(flag, i), F.lit(False))), "\n")
    return (marked.withColumns({"text": F.when(F.col(at).isNull(), F.col("text")).otherwise(kept),
                                "n_dropped": F.coalesce(F.size(at), F.lit(0))})
            .select(*[c for c in docs.columns if c != "n_dropped"], "n_dropped"))
