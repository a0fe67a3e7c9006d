"""Learn a lexicon from scored texts by ridge regression of each text's unnormalized valence sum on its word counts.

The valences minimize the sum of squared errors plus the sum of squared valences, without an intercept.
``pyspark.ml`` is used when the coefficient vector fits in a single task. Larger vocabularies use a conjugate
gradient solver that stores every vector as a DataFrame. Both converge tightly enough to agree within 0.001.
"""

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    stddev_samp,
    when,
    xxhash64,
)

from moodtide.functions.sentiment import to_tenths, denormalize_score
from moodtide.functions.text import tokens
from moodtide.operators.distributions import is_varying
from moodtide.support.frames import (
    cached,
    materialize,
    create_small_df,
    materialize_to_parquet,
)

MAX_VECTOR_TOKENS = 500_000
# Tokens that occur in more posts than this are salted across several join keys to limit skew.
POSTS_PER_KEY = 1_000_000

_MAX_ITERATIONS = 2_000
# The conjugate gradient solver stops once every valence is provably within this distance of the exact solution.
_TOLERANCE = 5e-4
# L-BFGS runs until the objective no longer changes in double precision.
_OBJECTIVE_TOLERANCE = 1e-15


def learn_valences(
    archive: DataFrame,
    min_posts: int = 5,
    vector_limit: int = MAX_VECTOR_TOKENS,
    posts_per_key: int = POSTS_PER_KEY,
) -> DataFrame:
    """Return ``token``, ``posts`` and the fitted ``valence`` for each word in at least ``min_posts`` scored posts."""
    valid_posts = archive.filter(col("text").isNotNull() & (F.abs("sentiment") < 1))
    examples = valid_posts.select(
        "record_id",
        tokens("text").alias("words"),
        denormalize_score(col("sentiment")).alias("label"),
    )
    post_tokens = examples.select(explode(array_distinct("words")).alias("token"))
    vocabulary = materialize(
        post_tokens.groupBy("token")
        .agg(count("*").alias("posts"))
        .filter(col("posts") >= min_posts)
    )
    vocab_size, max_doc_freq = vocabulary.agg(count("*"), F.max("posts")).first()
    if not vocab_size:
        return vocabulary.withColumn("valence", lit(0.0))

    num_posts, label_stddev = examples.agg(
        count("*"), when(is_varying("label"), stddev_samp("label"))
    ).first()
    # pyspark.ml scales by standard deviations, so it cannot handle constant labels or a word that occurs in every post.
    if vocab_size <= vector_limit and label_stddev and max_doc_freq < num_posts:
        valences = _fit_with_vectors(
            examples, vocabulary, vocab_size, penalty=label_stddev / num_posts
        )
    else:
        valences = _fit_with_joins(examples, vocabulary, posts_per_key)
    return vocabulary.join(valences, "token")


def to_lexicon(valences: DataFrame) -> DataFrame:
    """Convert learned valences to the lexicon schema expected by the scorers."""
    return valences.select("token", to_tenths(col("valence")).alias("valence_tenths"))


def _fit_with_vectors(
    examples: DataFrame, vocabulary: DataFrame, vocab_size: int, penalty: float
) -> DataFrame:
    # The vocabulary is already known, so fit the vectorizer on it instead of rescanning the posts.
    vocab_words = vocabulary.select(array("token").alias("words"))
    vectorizer = CountVectorizer(
        inputCol="words", outputCol="features", vocabSize=vocab_size
    ).fit(vocab_words)
    regression = LinearRegression(
        regParam=penalty,
        fitIntercept=False,
        standardization=False,
        solver="l-bfgs",
        maxIter=_MAX_ITERATIONS,
    )
    with cached(vectorizer.transform(examples).select("features", "label")) as vectors:
        model = regression.setTol(_OBJECTIVE_TOLERANCE).fit(vectors)
    token_valences = zip(vectorizer.vocabulary, model.coefficients.toArray().tolist())
    rows = ({"token": token, "valence": valence} for token, valence in token_valences)
    return create_small_df(examples.sparkSession, rows, "token STRING, valence DOUBLE")


def _fit_with_joins(
    examples: DataFrame, vocabulary: DataFrame, posts_per_key: int
) -> DataFrame:
    """Solve (X'X + I) v = X'y by Jacobi-preconditioned conjugate gradient, without forming the word-pair matrix X'X."""
    salt_counts = vocabulary.select(
        "token", ceil(col("posts") / posts_per_key).alias("keys")
    )
    design_matrix = materialize_to_parquet(
        examples.select("record_id", "label", explode("words").alias("token"))
        .groupBy("record_id", "label", "token")
        .agg(count("*").cast("double").alias("x"))
        .join(salt_counts, "token")
        .withColumn("salt", pmod(xxhash64("record_id"), "keys"))
    )
    state = materialize(
        design_matrix.groupBy("token", "keys")
        .agg(expr("sum(x * x) + 1 AS diagonal"), expr("sum(x * label) AS target"))
        .withColumns(
            {"valence": lit(0.0), "residual": col("target"), "direction": lit(0.0)}
        )
    )
    previous_rho = None
    for _ in range(_MAX_ITERATIONS):
        rho, residual_norm = state.selectExpr(
            "sum(residual * residual / diagonal)", "sqrt(sum(residual * residual))"
        ).first()
        # All eigenvalues of X'X + I are at least 1, so the residual norm bounds the error in the valences.
        if residual_norm <= _TOLERANCE:
            return state.select("token", "valence")
        beta = rho / previous_rho if previous_rho else 0.0
        state = state.withColumn(
            "direction", col("residual") / col("diagonal") + beta * col("direction")
        )
        state = materialize(
            state.join(_multiply_by_gram_matrix(design_matrix, state), "token")
        )
        step_size = (
            rho / state.selectExpr("sum(direction * (image + direction))").first()[0]
        )
        updates = {
            "valence": col("valence") + step_size * col("direction"),
            "residual": col("residual") - step_size * (col("image") + col("direction")),
        }
        state = state.withColumns(updates).drop("image")
        previous_rho = rho
    raise ArithmeticError(
        f"the valences did not converge in {_MAX_ITERATIONS} iterations"
    )


def _multiply_by_gram_matrix(design_matrix: DataFrame, state: DataFrame) -> DataFrame:
    """Compute X'(X ``direction``) and return it in the ``image`` column, with one row per token."""
    salted = state.select(
        "token", "direction", explode(sequence(lit(0), col("keys") - 1)).alias("salt")
    )
    dot_product = F.sum(col("x") * col("direction")).over(
        Window.partitionBy("record_id")
    )
    with_dot_product = design_matrix.join(salted, ["token", "salt"]).withColumn(
        "post_value", dot_product
    )
    return with_dot_product.groupBy("token").agg(expr("sum(x * post_value) AS image"))
