"""Text functions callable by name from SQL.

They are SQL functions, not Python ones: the optimizer inlines their bodies
into the calling query, so they run in generated JVM code like any built-in.
``lower`` and ``upper`` are Spark built-ins already (locale-independent; the
upper case follows full Unicode rules, so 'ß' becomes 'SS').
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Name, signature and body of each function.
TEXT_FUNCTIONS = {
    "anagram_key": ("w STRING", "STRING", "array_join(sort_array(split(w, '')), '')"),
    "str_join": ("v ARRAY<STRING>", "STRING", "array_join(v, ',')"),
    "lower_text": ("s STRING", "STRING", "lower(s)"),
    "upper_text": ("s STRING", "STRING", "upper(s)"),
    "whitespace_tokens": ("s STRING", "ARRAY<STRING>",
                          "filter(split(s, '[ \\\\t\\\\n\\\\r\\\\f]+'), t -> t != '')"),
    "normalized_words": ("s STRING", "ARRAY<STRING>", "filter(split(lower(s), '[^a-z]+'), t -> t != '')"),
}


def register_text_functions(spark: SparkSession) -> list[str]:
    """Create the text functions as temporary SQL functions of the session."""
    for name, (params, returns, body) in TEXT_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return list(TEXT_FUNCTIONS)


# One row per distinct whitespace token of a corpus, with every text function
# applied.  SQL functions cannot feed a generator, so the explode splits with
# the built-in expression and the functions run in the projection.
TOKEN_FUNCTIONS_SQL = """
SELECT word, lower_text(word) AS lower, upper_text(word) AS upper, anagram_key(word) AS anagram_key,
       str_join(array(word, lower_text(word), upper_text(word))) AS joined,
       size(normalized_words(word)) AS normalized_words
FROM (SELECT DISTINCT word FROM (SELECT explode(split(line, '[ \\\\t\\\\n\\\\r\\\\f]+')) AS word FROM {lines})
      WHERE word != '')
"""


def sql_text_functions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the functions and apply them by name to the corpus's distinct tokens."""
    from textloom.sources.lines import read_table

    register_text_functions(spark)
    view = "textloom_corpus_lines"
    read_table(spark, tables_dir, "corpus_lines").createOrReplaceTempView(view)
    return spark.sql(TOKEN_FUNCTIONS_SQL.format(lines=view))
