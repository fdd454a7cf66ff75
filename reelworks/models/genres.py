"""Predict a film's genre from its synopsis with a bag-of-words complement naive Bayes classifier.

The classes are imbalanced: one genre covers a third of the films, and standard naive Bayes would almost always
predict it. Complement naive Bayes instead fits each genre on the films of all the others (Rennie et al., 2003).
The model is a table with one row per word, and scoring is a join, so the vocabulary size is unbounded.
"""

from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.catalogue.cleaning import explode_genre_ids, join_genre_names
from reelworks.models.holdout import is_training, role
from reelworks.operators.joins import Lookup, join_lookup
from reelworks.scratch import stage

# Additive smoothing for word counts. Most words are rare, so adding 1 would overwhelm their signal.
SMOOTHING = 0.1
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def predict_genres(films: DataFrame, genres: DataFrame) -> DataFrame:
    """Return the ``role`` and ``predicted_genre_id`` of each film that has a synopsis.

    Predictions depend only on the text and are limited to genres in the training set, or null if it is empty.
    A training film counts towards each of its genres. Texts with no in-vocabulary words get the most frequent genre.
    """
    examples = stage(_build_examples(films, genres), "synopses")
    train_df = examples.where(is_training())
    class_counts = (
        train_df.select(F.explode("labels").alias("genre_id"))
        .groupBy("genre_id")
        .count()
    )
    classes = [
        genre_id
        for genre_id, _ in class_counts.orderBy(F.desc("count"), "genre_id").collect()
    ]
    if not classes:
        return examples.select(
            "id", "role", F.lit(None).cast("int").alias("predicted_genre_id")
        )

    words_df = examples.select("id", F.explode("words").alias("word"))
    scores = F.array(*(F.sum(F.col("weights")[i]) for i in range(len(classes))))
    scored_df = (
        join_lookup(words_df, _compute_word_weights(train_df, classes), ["word"])
        .groupBy("id")
        .agg(scores.alias("scores"))
    )
    best_position = F.coalesce(
        F.array_position("scores", F.array_max("scores")).cast("int"), F.lit(1)
    )
    prediction = F.element_at(F.lit(classes), best_position).alias("predicted_genre_id")
    return examples.join(scored_df, "id", "left").select("id", "role", prediction)


def _compute_word_weights(train_df: DataFrame, classes: list[int]) -> Lookup:
    """Return per-class ``weights`` for each ``word``: its negative log-likelihood in the class's complement."""
    complement_counts = [
        F.size("labels") - F.array_contains("labels", genre_id).cast("int")
        for genre_id in classes
    ]
    words_df = train_df.select("labels", F.explode("words").alias("word"))
    counts = Lookup.of(
        words_df.groupBy("word").agg(
            F.array(*map(F.sum, complement_counts)).alias("counts")
        )
    )
    smoothed_counts = [F.col("counts")[i] + SMOOTHING for i in range(len(classes))]
    totals = counts.rows.agg(*map(F.sum, smoothed_counts)).first()
    weights = F.array(
        *(
            log(total or 1) - F.ln(count)
            for count, total in zip(smoothed_counts, totals)
        )
    )
    return Lookup(counts.rows.select("word", weights.alias("weights")), counts.is_small)


def _build_examples(films: DataFrame, genres: DataFrame) -> DataFrame:
    """Return each film's known genres as ``labels`` and the distinct words of its lexicographically last synopsis."""
    valid_films = films.where(F.col("id").isNotNull())
    texts = (
        valid_films.where(F.col("overview") != "")
        .groupBy("id")
        .agg(F.max("overview").alias("text"))
    )
    film_genres = join_genre_names(explode_genre_ids(valid_films), genres)
    labels = film_genres.groupBy("id").agg(F.collect_set("genre_id").alias("labels"))
    # Uppercase first so that letters with multiple lowercase forms are case-folded consistently.
    words = F.array_distinct(
        F.regexp_extract_all(F.lower(F.upper("text")), F.lit(WORD_PATTERN), 0)
    )
    return texts.join(labels, "id", "left").select(
        "id",
        "labels",
        role(F.col("labels").isNotNull(), "unlabelled").alias("role"),
        words.alias("words"),
    )
