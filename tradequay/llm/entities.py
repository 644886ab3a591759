"""Detecting personal data and secrets in a text, with built-in functions only.

Most kinds are known by their shape, and a secret also by the label before it. A person is known by a listed given name,
a title, or words around the name such as "signed by" and "said". The name is then the whole run of capitalized words,
initials and particles, and a secret goes on to its closing quote or to white space: better too much than half.
Once a text has named someone like that, those words count as names wherever else they stand in it.
"""

from __future__ import annotations

from string import ascii_letters, ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names, by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Amanda Amelia Amy Angela Anna Ashley Barbara Camille Carmen Catherine Charlotte
        Christine Claudia Deborah Elena Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia
        Karen Kimberly Laura Linda Lisa Lucia Margaret Maria Marie Mary Melissa Michelle Monika Nancy Nicole Olivia
        Patricia Priya Rachel Rebecca Sandra Sarah Sofia Sophie Stephanie Susan Ursula""",
    (
        "latin",
        "male",
    ): """Ahmed Alexander Andrew Anthony Antonio Benjamin Brian Carlos Charles Christopher Daniel David
        Diego Donald Edward Eric Francisco George Hans Henry Jacob Jacques James Jason Javier Jeffrey John Jonathan José
        Joseph Joshua Juan Kenneth Kevin Klaus Luis Lukas Matthew Michael Miguel Mohammed Nicholas Pablo Patrick Paul
        Peter Pierre Rahul Richard Robert Ryan Samuel Stefan Stephen Steven Thomas Timothy William Wolfgang""",
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    ("greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}
# Common Chinese surnames, and the titles that follow them.
HAN_SURNAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗郑"
HAN_TITLES = "先生|女士|小姐|太太"
TITLES = r"(?:Mrs?|Ms|Dr|Prof|Mme|Mlle|Sra?)\.?|Miss|Herr|Frau|Monsieur|Madame|[Гг]осподин|[Гг]оспожа"

# Words that stand before or after a full name, within one, and, capitalized or not, never in one.
NAME_PREFIX_CUES = r"(?:signed|written|posted|reported) by |(?:name|author|from|attn): |dear |regards,\s|sincerely,\s"
NAME_SUFFIX_CUES = r" (?:said|says|wrote|told|sagte|dijo)\b| <[^\s<>@]{1,64}+@"
NAME_PARTICLES = (
    "al|bin|da|das|de|del|della|den|der|di|dos|du|el|ibn|la|le|ten|ter|van|von|zu"
)
FUNCTION_WORDS = """After Also And As At Before But By For From He However If In Is It Later Now Of On Once Or She That
    The Then They This To Today Was We When While With Yesterday""".split()

# Scripts without case are written without spaces, so their letters may touch a mention.
_CASED_ALNUM_CHARS = r"\p{Ll}\p{Lu}0-9"
_START = rf"(?<![{_CASED_ALNUM_CHARS}])"
_END = rf"(?![{_CASED_ALNUM_CHARS}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_SECRET_LABEL = (
    r"""(?i:token|secret|password|passphrase|passwd|[_-]key|apikey)["']?\s?[:=]\s?"""
)
_QUOTED_SECRET = "|".join(
    rf"(?<={quote})(?<={_SECRET_LABEL}{quote})(?:\\.|[^{quote}\r\n]){{8,}}+"
    for quote in "\"'"
)
# Without quotes, a secret is told from a plain word by a digit or a sign. Punctuation after it stays.
_UNQUOTED_SECRET = rf"""(?=[A-Za-z_./+-]{{0,64}}+[\d@#$%^&*])(?<={_SECRET_LABEL})\S{{8,}}(?<![.,;)\]}}"'])"""

ENTITY_PATTERNS = {
    "secret": rf"{_QUOTED_SECRET}|{_UNQUOTED_SECRET}|AKIA[0-9A-Z]{{16}}|gh[pousr]_\w{{30,}}+|sk-[\w-]{{20,}}+",
    "email": rf"[{_CASED_ALNUM_CHARS}_][{_CASED_ALNUM_CHARS}._%+-]{{0,63}}+@(?:[{_CASED_ALNUM_CHARS}-]{{1,63}}+\.){{1,8}}[A-Za-z]{{2,24}}",
    "iban": r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?\d[A-Z0-9]{3}){2,6}(?: ?\d{1,3})?",
    "card": r"\d{16}|[2-6]\d{12,18}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ipv4": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "ipv6": rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3,4}[ .-]\d{4}|\+\d(?:[ .-]?\d){7,14}|1[3-9]\d{9}",
}

_GIVEN_NAME_PATTERN = "|".join(
    name for names in GIVEN_NAMES.values() for name in names.split()
)
_NAME_WORD = rf"(?!(?:{'|'.join(FUNCTION_WORDS)}){_END})\p{{Lu}}(?:'\p{{Lu}})?\p{{Ll}}[\p{{Ll}}\p{{Lu}}]*+"
_INITIALS = r"(?:\p{Lu}\. ?)*+"
_NAME_PART = f"{_INITIALS}(?:(?:{NAME_PARTICLES})[ -]|d')*+{_NAME_WORD}"
_NAME_CONTEXTS = [
    f"(?:(?:{TITLES}) )++",
    f"(?=(?:{_GIVEN_NAME_PATTERN})[ -]{_NAME_PART})",
    f"(?={_NAME_WORD} {_NAME_PART})(?<=(?i:{NAME_PREFIX_CUES}))",
    f"(?={_NAME_WORD}(?:[ -]{_NAME_PART}){{1,3}}+(?:{NAME_SUFFIX_CUES}))",
]
_TWO_WORD_LOOKAHEAD = (
    rf"(?=\p{{L}}{{2,20}}+\.?[ -](?:\p{{Lu}}|(?:{NAME_PARTICLES})[ -]|d'))"
)
_PERSON = f"(?:{_TWO_WORD_LOOKAHEAD}(?:{'|'.join(_NAME_CONTEXTS)})|(?<=ame is ))({_NAME_PART}(?:[ -]{_NAME_PART})*+)"
# A surname, or the given name between one and its title. One range first rules out other scripts.
_HAN = r"[\u4E00-\u9FA5]"
_SURNAME = f"[{HAN_SURNAMES}]"
_HAN_NAME = f"{_HAN}(?:(?<={_SURNAME})(?={_HAN}{{0,2}}(?:{HAN_TITLES}))|(?<={_SURNAME}.){_HAN}??(?={HAN_TITLES}))"
_ANY_ENTITY_FORMAT = f"({'|'.join(ENTITY_PATTERNS.values())}){_END}"

# Most places are ruled out at once: those within a word, and those where a plain word starts. Java tests letters that
# are listed one by one much faster than ranges or properties. After a quote, even a plain word can be a secret.
_AFTER_QUOTE = """(?<=["'])"""
_LOWERCASE_LETTERS = ascii_lowercase + "".join(
    filter(str.islower, map(chr, range(0xDF, 0x100)))
)
_CANDIDATE = rf"(?<![{ascii_letters}{_LOWERCASE_LETTERS}])(?:(?![{_LOWERCASE_LETTERS}]*+[.,]?\s)|{_AFTER_QUOTE})"
_STRUCTURED_ENTITY = rf"(?:(?![{ascii_letters}{_LOWERCASE_LETTERS}]{{1,19}}+[.,]?\s)|{_AFTER_QUOTE}){_ANY_ENTITY_FORMAT}"


def has_mention(text: Column) -> Column:
    return text.rlike(
        f"{_HAN_NAME}|{_CANDIDATE}{_START}(?:{_STRUCTURED_ENTITY}|{_PERSON})"
    )


def mention_pattern(text: Column) -> Column:
    """The pattern of every mention in this text. Its one group holds any mention but a name."""
    people = F.regexp_extract_all(text, F.lit(_CANDIDATE + _START + _PERSON), 1)
    words = F.regexp_extract_all(
        F.array_join(people, " "), F.lit(rf"{_NAME_WORD}|\p{{Lu}}\."), 0
    )
    names = F.transform(
        F.array_distinct(words),
        lambda word: F.replace(word, F.lit("."), F.lit(r"(?=\.)")),
    )
    alternatives = F.concat_ws("|", F.lit(_STRUCTURED_ENTITY), names)
    return F.concat(
        F.lit(f"{_HAN_NAME}|{_CANDIDATE}{_START}(?:"), alternatives, F.lit(f"){_END}")
    )


def mentions(text: Column, pattern: Column) -> Column:
    """The ``kind`` and the wording, ``mention``, of each match of :func:`mention_pattern`, in order."""

    def described(mention: Column, shaped: Column) -> Column:
        # Only a secret is known by what stands before it rather than by its own shape.
        kinds = (
            F.when(mention.rlike(f"^(?:{shape})$"), kind)
            for kind, shape in ENTITY_PATTERNS.items()
        )
        kind = F.coalesce(F.when(shaped == "", "name"), *kinds, F.lit("secret"))
        return F.struct(kind.alias("kind"), mention.alias("mention"))

    return F.zip_with(
        F.regexp_extract_all(text, pattern, 0),
        F.regexp_extract_all(text, pattern, 1),
        described,
    )
