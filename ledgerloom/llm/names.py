"""Reference data and helpers for personal names, by Unicode script."""

import unicodedata
from typing import NamedTuple

FEMALE, MALE = "female", "male"


class Script(NamedTuple):
    """A script's letters, common names and gendered suffixes, used to generate synthetic names."""

    consonants: str
    vowels: str
    given_names: dict[str, list[str]]
    given_endings: dict[str, str]
    surname_stems: list[str]
    surname_endings: dict[str, str]


# Common given names and surnames, in lowercase.
SCRIPTS = {
    "LATIN": Script(
        "bcdfghjklmnprstvz",
        "aeiou",
        {
            FEMALE: """alice amanda amy angela anna ashley barbara camille carmen caroline catherine
                claire deborah elena elizabeth emily emma fatima hannah helen isabel jane jennifer
                jessica julia karen laura linda lisa lucía margaret maria marie mary melissa
                michelle monika nancy nicole olivia patricia priya rachel rebecca sandra sarah
                sophie stephanie susan""".split(),
            MALE: """ahmed alexander andreas andrew anthony antonio benjamin brian carlos charles
                christopher daniel david edward eric françois george hans james jason javier john
                jonathan josé joseph joshua juan kevin klaus louis luis matthew michael miguel
                mohammed patrick paul peter pierre richard robert ryan samuel stefan steven thomas
                william""".split(),
        },
        {FEMALE: "ina", MALE: "ando"},
        """bernard brown davis dubois fernández fischer garcía johnson jones lópez martin miller
            moreau müller rossi schmidt smith taylor weber wilson""".split(),
        {FEMALE: "", MALE: ""},
    ),
    "CYRILLIC": Script(
        "бвгдзклмнпрстф",
        "аеиоу",
        {
            FEMALE: "анна екатерина елена ирина мария наталья ольга светлана татьяна".split(),
            MALE: "александр алексей андрей владимир дмитрий иван михаил николай сергей".split(),
        },
        {FEMALE: "ина", MALE: "имир"},
        "волк иван кузнец мороз новик петр поп смирн сокол".split(),
        {FEMALE: "ова", MALE: "ов"},
    ),
    "GREEK": Script(
        "βγδζθκλμνπρτφχ",
        "αεηιο",
        {
            FEMALE: "αικατερίνη βασιλική γεωργία ελένη μαρία σοφία".split(),
            MALE: "γεώργιος δημήτριος ιωάννης κωνσταντίνος νικόλαος παναγιώτης".split(),
        },
        {FEMALE: "ία", MALE: "ος"},
        "αλεξ γεωργ δημ νικολ παπαδ πετρ".split(),
        {FEMALE: "οπούλου", MALE: "όπουλος"},
    ),
}

# Honorifics mapped to the gender they indicate, or None if neutral.
TITLES = {
    **dict.fromkeys("Mrs Ms Miss Frau Madame Mme Señora Sra г-жа".split(), FEMALE),
    **dict.fromkeys("Mr Herr Monsieur Señor г-н".split(), MALE),
    **dict.fromkeys("Dr Prof Mx".split()),
}

# Self-introduction phrases that precede a name.
INTRODUCTIONS = (
    "my name is",
    "mein name ist",
    "ich heiße",
    "je m'appelle",
    "me llamo",
    "меня зовут",
    "ονομάζομαι",
)

# Context cues before or after two capitalized words that identify them as a full name.
NAME_PREFIX_CUES = ("dear", "regards,", "sincerely,", "author:", "name:", "written by")
NAME_SUFFIX_CUES = ("was born", "wrote", "replied")

# Name particles that appear between a given name and a surname.
PARTICLES = ("da", "de", "del", "der", "di", "la", "van", "von")

# Feminine surname suffixes in languages that inflect surnames by gender.
_FEMALE_SURNAME_ENDINGS = ("ова", "ева", "ёва", "ина", "ая", "ου", "η")
_PAGE_SIZE = 128
_alphabet_cache: dict[str, str] = {}


def _script_name(char: str) -> str:
    return unicodedata.name(char, "").partition(" ")[0]


def detect_script(word: str) -> Script | None:
    """Return the script of the word's first character, or None if it is unsupported."""
    return SCRIPTS.get(_script_name(word[0]))


def get_alphabet(char: str) -> str:
    """Return the characters in ``char``'s 128-code-point page with the same script and Unicode category."""
    if char not in _alphabet_cache:
        page_start = ord(char) - ord(char) % _PAGE_SIZE
        page = map(chr, range(page_start, page_start + _PAGE_SIZE))
        _alphabet_cache[char] = "".join(
            other
            for other in page
            if _script_and_category(other) == _script_and_category(char)
        )
    return _alphabet_cache[char]


def _script_and_category(char: str) -> tuple[str, str]:
    return _script_name(char), unicodedata.category(char)


def infer_given_name_gender(name: str) -> str | None:
    names_by_gender = script.given_names if (script := detect_script(name)) else {}
    return next(
        (
            gender
            for gender in names_by_gender
            if name.lower() in names_by_gender[gender]
        ),
        None,
    )


def infer_surname_gender(name: str) -> str:
    return FEMALE if name.lower().endswith(_FEMALE_SURNAME_ENDINGS) else MALE
