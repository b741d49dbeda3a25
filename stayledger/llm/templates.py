"""Build text templates (tokens with numbers, names and units replaced by placeholders) and their sliding windows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
PRONOUN = "<pronoun>"

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".upper().split()

# Units of money, proportion, time, length, mass, volume and speed.
UNITS = """
    $ € £ ¥ dollar dollars cent cents euro euros yen % percent ° degree degrees
    second seconds minute minutes hour hours day days week weeks month months year years
    mm cm km meter meters metre metres centimeter centimeters centimetre centimetres kilometer kilometers kilometre
    kilometres inch inches foot feet yard yards mile miles
    mg kg gram grams kilogram kilograms ton tons ounce ounces oz pound pounds lb lbs
    ml liter liters litre litres gallon gallons cup cups mph kph
""".upper().split()

# Gendered pronouns, which can change when a name is substituted.
PRONOUNS = "he she him her his hers himself herself".upper().split()

# Common sentence-initial words, which are not treated as names even when capitalized.
SENTENCE_OPENERS = """
    after an at before but calculate each every find for how if in it on suppose that the then there they this
    what when where which who why
""".upper().split()

_WORD_PATTERN = r"[\p{L}\p{M}]++|\p{Nd}++(?:[.,]\p{Nd}++)*+|[$€£¥%°]"


def tokenize_words(text: Column) -> Column:
    """Tokenize ``text`` into words, numbers and unit symbols, dropping punctuation."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def fold_case(words: Column) -> Column:
    """Convert ``words`` to uppercase, which also makes ``ß`` and ``SS`` compare equal."""
    return F.transform(words, lambda word: F.upper(word))


def build_template(words: Column, folded_words: Column) -> Column:
    """Replace variable tokens in ``folded_words`` with typed placeholders. Title-case words are treated as names."""

    def mask_token(word: Column, upper: Column) -> Column:
        quantity_token = F.when(upper.isin(NUMBER_WORDS), NUMBER).when(
            upper.isin(UNITS), UNIT
        )
        vocabulary_token = quantity_token.when(upper.isin(PRONOUNS), PRONOUN).otherwise(
            upper
        )
        return (
            F.when(
                upper.isin(*NUMBER_WORDS, *UNITS, *PRONOUNS, *SENTENCE_OPENERS),
                vocabulary_token,
            )
            .when(
                word == upper, F.when(upper.rlike(r"^\p{Nd}"), NUMBER).otherwise(upper)
            )
            .when(word.startswith(F.substring(upper, 1, 1)), NAME)
            .otherwise(upper)
        )

    return F.zip_with(words, folded_words, mask_token)


def explode_windows(df: DataFrame, max_width: int) -> DataFrame:
    """Return one row per sliding window of ``width`` tokens in ``marks``, with its ``start`` and ``window`` hash.

    Exploding the start offsets first keeps the hashing in codegen; Spark would interpret it inside ``transform``.
    """
    tokens = F.col("marks")
    width = F.col("width")
    start = F.col("start")
    starts = F.when(
        F.size(tokens) >= width, F.sequence(F.lit(0), F.size(tokens) - width)
    )
    window_tokens = (
        F.when(width > offset, F.get(tokens, start + offset))
        for offset in range(max_width)
    )
    return df.withColumn("start", F.explode(starts)).withColumn(
        "window", F.xxhash64(*window_tokens)
    )


def evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it per array element."""
    return F.transform(F.array(value), fn)[0]
