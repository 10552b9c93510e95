"""Headline tone from a lexicon that is given as a table of tokens and valences."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.functions.scalars import sentiment_label
from tidemark.schemas import NEWS_TYPES

NEGATIONS = ("not", "no", "never", "without")
NEGATION_FACTOR = -0.74
REACH = 3  # words that a negation acts on


def lexicon_scores(records: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(headline, hits, sentiment, sentiment_label) for each distinct news headline."""
    return score_headlines(records.filter(F.col("source_type").isin(NEWS_TYPES)), lexicon)


def score_headlines(rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(headline, hits, sentiment, sentiment_label) for each distinct ``headline`` of any rows.

    A word's valence is the mean of its lexicon entries between -4 and 4.
    Words meet the lexicon in a join, so its size doesn't matter; a headline
    without hits scores 0, and only the empty one scores null.
    """
    valences = (lexicon.filter(F.col("valence").between(-4, 4)).groupBy(F.lower("token").alias("word"))
                .agg(F.avg("valence").alias("valence")))
    heads = rows.filter(F.col("headline").isNotNull()).select("headline").distinct()
    found = F.regexp_extract_all(F.lower("headline"), F.lit(r"[\p{L}\p{Nd}_']+"), F.lit(0))
    stripped = F.transform(found, lambda w: F.regexp_replace(w, "^'+|'+$", ""))
    split = heads.withColumn("words", F.filter(stripped, lambda w: w != ""))
    negations = F.transform("words", lambda w: w.isin(*NEGATIONS) | w.endswith("n't"))
    before = lambda i: F.slice("negations", F.greatest(i - REACH, F.lit(0)) + 1, F.least(i, F.lit(REACH)))
    placed = (split.withColumn("negations", negations)
              .select("headline", F.explode_outer(F.transform("words", lambda w, i: F.struct(
                  w.alias("word"), F.exists(before(i), lambda x: x).alias("negated")))).alias("w"))
              .select("headline", "w.*"))
    valence = F.col("valence") * F.when(F.col("negated"), NEGATION_FACTOR).otherwise(1.0)
    total = F.coalesce("total", F.lit(0.0))
    return (placed.join(valences, "word", "left").groupBy("headline")
            .agg(F.count("valence").alias("hits"), F.sum(valence).alias("total"))
            .withColumn("sentiment", F.when(F.col("headline") != "", F.round(total / F.sqrt(total * total + 15), 4)))
            .select("headline", "hits", "sentiment", sentiment_label("sentiment").alias("sentiment_label")))


# DuckDB form over ``bronze_records`` and ``sentiment_lexicon``.
LEXICON_SCORES_SQL = r"""
WITH words AS (
  SELECT headline, list_filter(list_transform(regexp_extract_all(lower(headline), '[\p{L}\p{Nd}_'']+'),
                                              lambda w: trim(w, '''')), lambda w: w <> '') AS w
  FROM (SELECT DISTINCT headline FROM bronze_records
        WHERE source_type IN ('crypto_news', 'news') AND headline IS NOT NULL)),
valences AS (
  SELECT lower(token) AS token, avg(valence) AS valence FROM sentiment_lexicon
  WHERE valence BETWEEN -4 AND 4 GROUP BY lower(token)),
hits AS (
  SELECT headline, count(*) AS hits, sum(valence * CASE WHEN len(list_filter(w[greatest(i - 3, 1):i - 1],
           lambda x: x IN ('not', 'no', 'never', 'without') OR ends_with(x, 'n''t'))) > 0 THEN -0.74 ELSE 1 END) AS s
  FROM (SELECT headline, w, unnest(range(1, len(w) + 1)) AS i FROM words) p JOIN valences v ON v.token = p.w[p.i]
  GROUP BY headline),
scored AS (
  SELECT headline, coalesce(hits, 0) AS hits,
         CASE WHEN headline <> '' THEN round(coalesce(s, 0) / sqrt(coalesce(s, 0) ^ 2 + 15), 4) END AS sentiment
  FROM words LEFT JOIN hits USING (headline))
SELECT *, CASE WHEN sentiment > 0.15 THEN 'positive' WHEN sentiment < -0.15 THEN 'negative' ELSE 'neutral' END AS sentiment_label
FROM scored"""
