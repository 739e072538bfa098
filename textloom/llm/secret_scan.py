"""Find credentials in texts, with a random forest to drop look-alikes.

Candidates are long runs of letters and digits, runs with an issuer's prefix,
passwords in URLs, and whatever is assigned to a name such as ``password``,
however short or plain it is.  A forest trained on labelled findings tells keys and passwords from checksums, identifiers and
placeholders by their length, how likely their letters follow each other in
ordinary text, how much of them frequent words make up, where the text comes
from and the words beside them.  What is ordinary is counted over all the texts to be searched.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm.common import SPACED_WORD, let, matches, saved
from textloom.sources.lines import read_table

PREFIXES = "AKIA|ASIA|AIza|gh[pousr]_|xox[abprs]-|sk_live_"
#: Characters that keys are made of: sixteen or more with a digit among them, or any number after an issuer's prefix.
RUN_CHARACTERS = "[A-Za-z0-9+/_-]"
RUN = rf"(?<![A-Za-z0-9+/_-])(?:(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{{16,}}+|(?:{PREFIXES})[A-Za-z0-9+/_-]++)"
#: Words that placeholders are made of.
PLACEHOLDERS = "example|sample|test|dummy|changeme|your|insert|secret|password|token|key|here|foo|bar|xxxx|0000|1234"
SECRET_WORDS = "secret|token|passw|passphrase|pwd|credential|auth(?!or)|bearer|api.?key|access.?key|private.?key"
#: A name that holds such a word, up to the ``=`` or ``:`` after it, and the value: in quotes, or up to white space.
NAME = rf"(?i:{SECRET_WORDS}|pass(?![a-z]))[A-Za-z0-9_.-]{{0,255}}+[\"'\]]{{0,2}}+[ \t]*+(?::=|=>|==?|:(?!//))[ \t]*+"
ASSIGNED = NAME + r"""(?:"([^"\n]++)"|'([^'\n]++)'|["']?([^\s"'<>]*[^\s"'<>.,;:)\]}]))"""
#: The password of a URL.
IN_URL = r"://[^\s/:@]*+:([^\s/]+)@"
OTHER_WORDS = "sha|md5|commit|digest|checksum|hash|uuid|guid|revision|card|isbn|invoice|order|phone"
ISSUERS = f"^({PREFIXES})"
SAMPLE_PATHS = "test|example|sample|fixture|mock|docs?/"
REDACTED = "[SECRET]"
#: Size of the dictionary: so many of the most frequent words.
DICTIONARY_WORDS = 2000
LETTERS = "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Language:
    """What ordinary text is like; without any text, every word and letter pair is neither likely nor unlikely."""

    #: Frequent words of four letters or more, the most frequent first.
    words: tuple[str, ...] = ()
    #: For each pair of letters, the log of how much likelier the second follows the first than by chance.
    pairs: tuple[float, ...] = (0.0,) * len(LETTERS) ** 2

    def covered(self, text: Column) -> Column:
        """Number of characters of a lower-case text that frequent words make up."""
        endings: dict[str, list[str]] = {}
        for word in sorted(self.words, key=len, reverse=True):
            endings.setdefault(word[0], []).append(word[1:])
        pattern = "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in endings.items())
        return F.length(text) - F.length(F.regexp_replace(text, pattern or "(?!)", ""))

    def likelihood(self, text: Column) -> Column:
        """Sum of ``pairs`` over all neighbouring letters of a lower-case text."""
        table = F.split(F.lit(" ".join(f"{p:.4f}" for p in self.pairs)), " ").cast("array<double>")

        def place(letter: Column) -> Column:
            return F.ascii(letter) - ord("a")

        found = F.regexp_extract_all(text, F.lit("(?=([a-z][a-z]))"), F.lit(1))
        return F.aggregate(found, F.lit(0.0), lambda total, pair: total + F.get(
            table, place(pair) * len(LETTERS) + place(F.substring(pair, 2, 1))))


@dataclass(frozen=True)
class Detector:
    """A trained forest and the language its measures refer to."""

    forest: PipelineModel
    language: Language


def learn_language(docs: DataFrame, text_col: str = "text") -> Language:
    """Count words and letter pairs over all texts.  Null texts hold none."""
    counts = saved(docs.select(F.explode(matches(F.lower(text_col), r"\b[a-z]{4,20}+\b")).alias("word"))
                   .groupBy("word").agg(F.count("*").alias("n")), "words")
    words = counts.orderBy(F.desc("n"), "word").limit(DICTIONARY_WORDS).collect()
    pairs = (counts.select(F.explode(F.regexp_extract_all("word", F.lit("(?=(..))"), F.lit(1))).alias("pair"), "n")
             .groupBy("pair").agg(F.sum("n").alias("n")).collect())
    seen = {row.pair: row.n for row in pairs}
    firsts = {a: sum(seen.get(a + b, 0) for b in LETTERS) for a in LETTERS}
    return Language(tuple(row.word for row in words), tuple(
        log((seen.get(a + b, 0) + 1) / (firsts[a] + len(LETTERS)) * len(LETTERS)) for a in LETTERS for b in LETTERS))


def _inside(word: Column) -> Column:
    """Candidates in a word: the assigned value, the password of a URL, and runs that are in neither."""
    value = F.concat(*[F.regexp_extract(word, ASSIGNED, i) for i in (1, 2, 3)])
    whole = F.filter(F.array(value, F.regexp_extract(word, IN_URL, 1)), lambda x: x != "")
    return let(whole, lambda held: F.array_distinct(F.concat(held, F.filter(
        matches(word, RUN), lambda run: ~F.exists(held, lambda x: F.contains(x, run))))))


def candidates(texts: DataFrame, text_col: str, path_col: str | None) -> DataFrame:
    """Replace the text by one row per candidate: ``candidate``, ``before`` and ``after`` it, and ``path``."""
    text = F.col(text_col)
    words = F.col("_words")
    beside = F.transform(words, lambda w, i: F.struct(
        w.alias("word"), F.concat_ws(" ", F.get(words, i - 2), F.get(words, i - 1)).alias("before"),
        F.get(words, i + 1).alias("after")))
    held = f"{RUN}|{ASSIGNED}|{IN_URL}"
    # A name and its value are one word, with the spaces between and in them.
    word = rf"[^\s]*?{ASSIGNED}[\"']?|{SPACED_WORD}"
    return (texts.where(text.rlike(held))
            .withColumn("path", F.lower(F.coalesce(F.col(path_col).cast("string"), F.lit(""))) if path_col else F.lit(""))
            .withColumn("_words", F.explode(F.array(matches(text, word)))).drop(text_col)
            .withColumn("_found", F.explode(F.filter(beside, lambda x: x["word"].rlike(held)))).drop("_words")
            .withColumn("candidate", F.explode(_inside(F.col("_found.word"))))
            .withColumn("before", F.lower(F.concat_ws(" ", "_found.before", F.call_function("substring_index", F.col("_found.word"), F.col("candidate"), F.lit(1)))))
            .withColumn("after", F.lower(F.coalesce("_found.after", F.lit("")))).drop("_found"))


def measures(language: Language) -> dict[str, Column]:
    """What the forest looks at, over the columns of ``candidates``."""
    c = F.col("candidate")
    size = F.length(c)

    def share(pattern: str) -> Column:
        return F.regexp_count(c, F.lit(pattern)) / size

    def has(column: str, pattern: str) -> Column:
        return F.col(column).rlike(pattern).cast("double")

    return {
        "size": F.least(size, F.lit(200)).cast("double"),
        "digits": share("[0-9]"), "capitals": share("[A-Z]"), "marks": share("[+/_-]"), "beyond_hex": share("[g-zG-Z]"),
        "other_marks": share("[^A-Za-z0-9+/_-]"), "code": has("candidate", r"[$%{(<\[]|\*\*|\.[a-z]"),
        "equals": has("before", r"=[ \t\"']*$"), "in_url": has("before", r"://[^\s/:@]*:$"),
        "turns": share("(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"),
        "repeats": share(r"(.)(?=\1)"),
        "dictionary": language.covered(F.lower(c)) / size, "letter_pairs": language.likelihood(F.lower(c)) / size,
        "placeholder": 1 - F.length(F.regexp_replace(F.lower(c), PLACEHOLDERS, "")) / size,
        "issuer": has("candidate", ISSUERS), "sample_path": has("path", SAMPLE_PATHS),
        "secret_before": has("before", SECRET_WORDS), "other_before": has("before", OTHER_WORDS),
        "secret_after": has("after", SECRET_WORDS), "other_after": has("after", OTHER_WORDS),
    }


def starter_findings(spark: SparkSession, language: Language = Language(), copies: int = 100) -> DataFrame:
    """Labelled findings to begin with: ``(text, path, is_secret)``, ``copies`` of each kind.

    All values are invented: they are digests of row numbers in the shapes
    that credentials and their look-alikes have, and frequent words where
    people write words.  Findings that people have
    reviewed have the same columns and can be added or used instead.
    """
    seed = F.concat_ws("-", "kind", "id")
    lower = F.sha1(seed)
    mixed = F.regexp_replace(F.base64(F.unhex(F.sha2(seed, 256))), "=", "")
    capitals = F.substring(F.regexp_replace(F.upper(F.concat(mixed, F.base64(F.unhex(lower)))), "[^A-Z2-7]", ""), 1, 16)
    digits = F.substring(F.regexp_replace(F.concat(F.sha2(seed, 512), F.sha2(lower, 512)), "[a-f]", ""), 1, 16)
    word = F.translate(F.substring(lower, 1, 14), "0123456789", "ghiklmnoru")
    short, capital = F.substring(word, 1, 6), F.upper(F.substring(word, 7, 1))
    lit = F.lit

    def plain(turn: int) -> Column:
        """A frequent word, another for each row and turn."""
        if not language.words:
            return F.substring(word, turn, 8)
        return F.get(F.split(lit(" ".join(language.words)), " "), F.pmod(F.xxhash64(seed, lit(turn)), lit(len(language.words))).cast("int"))

    kinds = [
        (True, "src/app", F.concat(lit('the token = "'), lower, lit('" of'))),
        (True, "web/page", F.concat(lit("and password="), F.substring(lower, 1, 18), lit(" to"))),
        (True, "src/app", F.concat(lit("api_key: "), F.substring(lower, 1, 32), lit(" then"))),
        (True, "web/page", F.concat(lit("this was AKIA"), capitals, lit(" for"))),
        (True, "src/app", F.concat(lit("uses AKIA"), capitals)),
        (True, "src/app", F.concat(lit("secret access key "), mixed, lit(" and"))),
        (True, "src/app", F.concat(lit("export ghp_"), F.substring(F.regexp_replace(mixed, "[+/]", "a"), 1, 36), lit(" now"))),
        (True, "web/page", F.concat(lit("this was AKIA"), F.translate(capitals, "234567", "QWERTY"), lit(" for"))),
        (True, "src/app", F.concat(lit("set password="), capital, short, F.substring(digits, 1, 2), lit("&"), F.substring(digits, 3, 1), lit(" in"))),
        (True, "web/page", F.concat(lit("with password: "), short, F.substring(digits, 1, 4), F.substring(word, 8, 2), lit(" on"))),
        (True, "web/page", F.concat(lit("the password: "), capital, short, F.substring(digits, 1, 1), lit("! and"))),
        (True, "src/app", F.concat(lit("DB_PWD="), F.substring(mixed, 1, 8), lit(" run"))),
        (True, "src/app", F.concat(lit("password="), F.substring(word, 1, 9), lit(" user"))),
        (True, "web/page", F.concat(lit("password="), plain(4), lit(" then"))),
        (True, "src/app", F.concat(lit('passphrase = "'), short, lit(" "), F.substring(word, 7, 5), lit(" "), F.substring(word, 3, 7), lit('" for'))),
        (True, "src/app", F.concat(lit("at postgres://app:"), F.substring(word, 1, 3), F.substring(digits, 1, 2), capital, F.substring(word, 8, 3), lit("@db/x now"))),
        (True, "src/app", F.concat(lit("at https://me:"), F.substring(word, 1, 9), lit("@host now"))),
        (False, "web/page", F.concat(lit("your password: "), plain(1), lit(" it"))),
        (False, "web/page", F.concat(lit("the secret: "), plain(2), lit(" more"))),
        (False, "web/page", F.concat(lit("The Token: "), capital, short, lit(" is"))),
        (False, "src/app", F.concat(lit("max_tokens: "), F.substring(digits, 1, 4), lit(" and"))),
        (False, "src/app", F.concat(lit("max_tokens="), F.substring(digits, 1, 4), lit(" and"))),
        (False, "src/app", F.concat(lit("password=${"), F.upper(short), lit("_PASSWORD} in"))),
        (False, "src/app", F.concat(lit("password="), short, lit(".get_"), F.substring(word, 8, 4), lit("() in"))),
        (False, "src/app", F.concat(lit("password: "), F.repeat(lit("*"), 8), lit(" in"))),
        (False, "src/app", F.concat(lit("password=changeme"), F.substring(digits, 1, 1), lit(" in"))),
        (False, "src/app", F.concat(lit("at https://user:password@"), short, lit(" now"))),
        (False, "web/page", F.concat(lit("the ASIA"), F.substring(capitals, 1, 3), lit(" market"))),
        (False, "src/app", F.concat(lit("see commit "), lower, lit(" for"))),
        (False, "web/page", F.concat(lit("checksum sha256: "), F.sha2(seed, 256), lit(" of"))),
        (False, "web/page", F.concat(lit("the page "), lower, lit(" of the"))),
        (False, "web/page", F.concat(lit("paid with "), digits, lit(" and"))),
        (False, "web/page", F.concat(lit("that "), word, F.substring(digits, 1, 3), lit(" is"))),
        (False, "web/page", F.concat(lit("it AND"), capitals, F.substring(digits, 1, 2), lit(" was"))),
        (False, "web/page", F.concat(lit("read news/2024/05/"), plain(1), lit("-"), plain(2), lit("-"), plain(3), lit(" or"))),
        (False, "src/app", F.concat(lit("call "), plain(1), lit("_"), plain(2), lit("_"), plain(3), lit("_"), F.substring(digits, 1, 2), lit(" or"))),
        (False, "tests/data", F.concat(lit("password=your-password-here-"), F.substring(digits, 1, 4), lit(" set"))),
        (False, "docs/guide", F.concat(lit('token = "example-token-'), F.substring(digits, 1, 6), lit('" in'))),
        (False, "tests/data", F.concat(lit('token = "'), lower, lit('" in'))),
        (False, "web/page", F.concat(lit("image "), F.repeat(mixed, 12), lit(" end"))),
    ]
    if language.words:  # only known words tell a password of letters from prose
        kinds.append((True, "web/page", F.concat(lit("the password: "), F.translate(word, "aeiou", "xqzjw"), lit(" it"))))
    rows = [spark.range(copies).withColumn("kind", lit(i)).select(text.alias("text"), lit(path).alias("path"), lit(secret).alias("is_secret"))
            for i, (secret, path, text) in enumerate(kinds)]
    found = rows[0]
    for more in rows[1:]:
        found = found.union(more)
    return found


def train(findings: DataFrame, language: Language = Language()) -> Detector:
    """Train the forest on labelled findings ``(text, path, is_secret)``, of which each holds one candidate or more."""
    looked_at = measures(language)
    features = candidates(findings, "text", "path").withColumns(looked_at).withColumn("label", F.col("is_secret").cast("double"))
    forest = Pipeline(stages=[VectorAssembler(inputCols=list(looked_at), outputCol="features"),
                              RandomForestClassifier(numTrees=30, maxDepth=8, seed=1)]).fit(features.coalesce(1))
    return Detector(forest, language)


def starter_detector(docs: DataFrame, text_col: str = "text") -> Detector:
    """A detector for these texts, trained on the findings to begin with."""
    language = learn_language(docs, text_col)
    return train(starter_findings(docs.sparkSession, language), language)


def find_secrets(docs: DataFrame, detector: Detector, id_col: str = "doc_id", text_col: str = "text",
                 path_col: str | None = None, least: float = 0.5) -> DataFrame:
    """``(doc_id, secret, probability)`` for each different credential of each document.

    Null texts hold none.  Rows with equal ids, null included, are one document.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"),
                        *([F.col(path_col).alias("_path")] if path_col else []))
    measured = candidates(texts, "_text", "_path" if path_col else None).withColumns(measures(detector.language))
    scored = detector.forest.transform(measured).withColumn("score", vector_to_array("probability")[1])
    return (scored.where(F.col("score") >= least).groupBy("doc_id", F.col("candidate").alias("secret"))
            .agg(F.max("score").alias("probability")))


def places(secret: Column) -> Column:
    """Pattern of the places where a credential counts as one; its first group is to be kept."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(secret, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    given = F.concat(F.lit(rf"({NAME}[\"']?|://[^\s/:@]*+:)"), quoted, F.lit(r"(?=[.,;:)\]}]*(?:[\s\"'<>@]|\z))"))
    alone = F.concat(F.lit(rf"|(?<!{RUN_CHARACTERS})"), quoted, F.lit(rf"(?!{RUN_CHARACTERS})"))
    return F.when(secret.rlike(rf"\A{RUN}\z"), F.concat(given, alone)).otherwise(given)


def redact_secrets(docs: DataFrame, detector: Detector, id_col: str = "doc_id", text_col: str = "text",
                   path_col: str | None = None) -> DataFrame:
    """Replace every credential by ``[SECRET]``, longer ones first; all documents and columns stay.

    What was assigned to a name or stands in a URL is replaced in such places
    only, as a password may be an ordinary word.  Keys are replaced wherever they stand alone.
    """
    found = saved(find_secrets(docs, detector, id_col, text_col, path_col).groupBy(F.col("doc_id").alias("_id"))
                  .agg(F.sort_array(F.collect_set(F.struct(F.length("secret"), "secret")), asc=False)["secret"].alias("_secrets")), "secrets")
    clean = F.aggregate("_secrets", F.col(text_col), lambda text, secret: F.regexp_replace(text, places(secret), F.lit("$1" + REDACTED)))
    return (docs.join(found, F.col(id_col).eqNullSafe(F.col("_id")), "left")
            .withColumn(text_col, F.when(F.col("_secrets").isNull(), F.col(text_col)).otherwise(clean)).drop("_id", "_secrets"))


def document_secrets_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in the documents: ``(doc_id, secret, probability)``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return find_secrets(docs, starter_detector(docs), path_col="source")
