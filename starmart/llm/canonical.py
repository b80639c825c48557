"""Text canonicalization: tokenize text and replace numbers, names and units with typed placeholders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    lit,
    regexp_extract_all,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from starmart.llm.corpus import text_or_empty

NUMBER, NAME, UNIT = PLACEHOLDERS = "<number>", "<name>", "<unit>"

# Spelled-out numbers.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
# Units of length, mass, volume, time and money, grouped by whether the plural adds an 's'.
_REGULAR_UNITS = """millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile acre hectare
    milligram gram kilogram ounce pound ton tonne milliliter liter millilitre litre pint quart gallon
    second minute hour day week month year cent dollar euro rupee peso degree""".split()
_OTHER_UNITS = "mm cm km inch inches foot feet ft mg kg oz lb lbs ml mph kph usd eur gbp yen yuan percent".split()
UNIT_WORDS = [*_REGULAR_UNITS, *(f"{unit}s" for unit in _REGULAR_UNITS), *_OTHER_UNITS]

# Matches a sequence of letters or a number with its separators. Other punctuation and symbols are ignored.
_WORD_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+"


def canonicalise(df: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Tokenize `text` and return `keep_cols` plus two equal-length array columns.

    `words` holds the uppercased tokens. `template` holds the same tokens with numbers, units and names replaced by
    placeholders. Any capitalized word that is not all uppercase counts as a name, including sentence-initial words.
    """
    tokens_df = df.select(
        *keep_cols,
        regexp_extract_all(text_or_empty(), lit(_WORD_PATTERN), 0).alias("spellings"),
    )
    normalized_df = tokens_df.withColumn(
        "words", transform("spellings", lambda spelling: upper(spelling))
    )
    return normalized_df.withColumn(
        "template", zip_with("spellings", "words", _mask_word)
    ).drop("spellings")


def is_slot(token: Column) -> Column:
    """Return whether a template token is a placeholder."""
    return token.isin(*PLACEHOLDERS)


def _mask_word(spelling: Column, word: Column) -> Column:
    # Digits sort before all letters.
    is_number = (word < "A") | word.isin([number.upper() for number in NUMBER_WORDS])
    is_unit = word.isin([unit.upper() for unit in UNIT_WORDS])
    is_name = word.startswith(substring(spelling, 1, 1)) & (spelling != word)
    return (
        when(is_number, NUMBER).when(is_unit, UNIT).when(is_name, NAME).otherwise(word)
    )
