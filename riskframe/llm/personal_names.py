"""Personal name detection based on titles and a dictionary of given names."""

import hmac
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

GivenNames = Mapping[tuple[str, str], Sequence[str]]

# Common given names by script and gender, excluding names that are also ordinary words.
GIVEN_NAMES: GivenNames = {
    ("Latin", "female"): (
        "Alice Anna Barbara Camille Carmen Claudia Elizabeth Emily Emma Fatima Hannah Isabel Jane Jennifer Jessica"
        " Julia Katharina Laura Linda Lucía Margaret Maria Marie Mary María Monika Nathalie Olivia Patricia Priya"
        " Sabine Sarah Sophie Susan"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Andreas Antonio Carlos Charles Daniel David François George Hans Jacques James Javier John Joseph José"
        " Juan Jürgen Klaus Luis Matthew Michael Miguel Mohammed Nicolas Paul Pedro Peter Pierre Richard Robert Stefan"
        " Thomas William"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία".split(),
    ("Greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος".split(),
}

# Titles in English, German, French and Spanish. They are not replaced, so any gender they indicate is preserved.
_TITLES = r"(?:Mrs?|Ms|Dr|Prof|Mme|Mlle|Sra?|Srta)\.?|Miss|Herrn?|Frau|Monsieur|Madame|Señora?"
NAME_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}[\p{L}\p{M}]{0,40}+(?:-\p{Lu}[\p{L}\p{M}]{1,40}+){0,3}+"
_WORD_START = r"(?=\p{Lu})(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"

# Gender-specific suffixes of Slavic and Greek surnames.
GENDERED_ENDINGS = "ова|ева|ина|ая|ов|ев|ин|ий|ova|ová|ska|ski|ος|ης|ου"


def extract_name_words(text: Column, given_names: GivenNames) -> Column:
    """Extract distinct name words. A name is up to three capitalised words after a title or led by a given name."""
    given_pattern = (
        "|".join(re.escape(name) for names in given_names.values() for name in names)
        or "(?!)"
    )
    prefix_pattern = f"(?:(?:{_TITLES}) ){{1,3}}|(?=(?:{given_pattern}){_WORD_END})"
    name_pattern = (
        f"{_WORD_START}(?:{prefix_pattern})({NAME_WORD}(?: {NAME_WORD}){{0,2}})"
    )
    names = F.regexp_extract_all(text, F.lit(name_pattern), 1)
    return F.array_distinct(
        F.flatten(F.transform(names, lambda name: F.split(name, "[ -]")))
    )


def build_name_pattern(words: Column) -> Column:
    """Build a regex that matches any of the name words, so that standalone surnames are also found."""
    pattern = F.concat(
        F.lit(f"{_WORD_START}(?:"), F.array_join(words, "|"), F.lit(f"){_WORD_END}")
    )
    return F.when(F.size(words) > 0, pattern)


def build_given_name_mapping(given_names: GivenNames, secret: str) -> dict[str, str]:
    """Map each lowercase given name to a pseudonym: the next name of the same script and gender in HMAC order."""
    mapping = {}
    for names in given_names.values():
        lowercase_names = {name.lower() for name in names}
        shuffled = sorted(
            lowercase_names,
            key=lambda name: hmac.digest(secret.encode(), name.encode(), "sha256"),
        )
        if len(shuffled) < 2 or mapping.keys() & shuffled:
            raise ValueError(
                "Each list of given names needs two names, and no name may be in two lists"
            )
        mapping |= dict(zip(shuffled, [*shuffled[1:], shuffled[0]]))
    return mapping
