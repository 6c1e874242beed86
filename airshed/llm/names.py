"""Reference data for detecting and generating personal names, by writing system."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Script:
    """Common given names by gender and syllables for synthetic names, as whitespace-separated strings.

    A synthetic surname consists of a stem, any number of linking syllables and an ending. In scripts
    with gendered surnames, those that match the ``feminine`` pattern get one of the
    ``feminine_endings``. A synthetic given name uses ``womens_endings`` or ``mens_endings`` instead.
    """

    unicode_name: str
    letters: str
    women: str
    men: str
    stems: str
    links: str
    endings: str
    womens_endings: str
    mens_endings: str
    feminine: str = ""
    feminine_endings: str = ""


LATIN = Script(
    unicode_name="Latin",
    letters="abcdefghijklmnopqrstuvwxyz",
    women="""Alice Anna Barbara Camille Carmen Charlotte Claudia Elizabeth Emily Emma Isabel
        Jane Jennifer Jessica Julia Katharina Laura Linda Lucia Margaret Maria Marie Mary Monika
        Nathalie Olivia Patricia Sarah Sophie Susan""",
    men="""Andrew Antonio Carlos Charles Daniel David François George Hans Jacques James Javier
        John José Joseph Juan Klaus Luis Mark Matthew Michael Miguel Paul Peter Pierre Richard
        Robert Thomas William Wolfgang""",
    stems="Ash Bram Cald Dorn Elm Fair Gild Hart Kirk Lang Mar Nor Oak Pen Rad Stan Thorn Wake",
    links="a e i o al el en er ing ol",
    endings="berg bourne by field ford ham ley mann mont son ton wick",
    womens_endings="ella ette ia ina",
    mens_endings="bert io ric us",
)
CYRILLIC = Script(
    unicode_name="Cyrillic",
    letters="абвгдежзиклмнопрстуфхцчшэюя",
    women="Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    men="Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    stems="Бел Волк Гром Дуб Зим Крыл Лебед Мороз Орл Сокол Тих Черн",
    links="ан ар ат ен ик ил ин ок ош ун",
    endings="ов ин ский",
    womens_endings="ана ета ислава",
    mens_endings="ей имир ислав",
    feminine="[ая]$",
    feminine_endings="ова ина ская",
)
GREEK = Script(
    unicode_name="Greek",
    letters="αβγδεζηθικλμνξοπρστυφχψω",
    women="Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία",
    men="Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης Χρήστος",
    stems="Αλεξ Βλαχ Γαλαν Δημ Ζαφειρ Καρρ Λαμπρ Μακρ Νικολ Πετρ Σταυρ Φωτ",
    links="αλ αν αρ ατ ελ ιν ιτ ον ορ ουλ",
    endings="άκης ίδης όπουλος",
    womens_endings="άνθη ία ίνη",
    mens_endings="έας ίας ίων",
    feminine="(?:ο[υύ]|[ηήαά])$",
    feminine_endings="άκη ίδου οπούλου",
)

# The last entry is also the fallback for unlisted scripts.
SCRIPTS = (CYRILLIC, GREEK, LATIN)

# Honorifics, which indicate that a name follows.
FEMALE_TITLES = "Mrs Ms Miss Frau Mme Mlle Madame Sra Señora"
MALE_TITLES = "Mr Herr Monsieur Sr Señor"
TITLES = f"{FEMALE_TITLES} {MALE_TITLES} Dr Prof"

# Fallback heuristic: with no other signal, a given name with this suffix is treated as female.
FEMALE_NAME_SUFFIX = "(?:a|elle|ette|ie|ine|[ая]|[αάηή])$"

# Capitalised words that often start a sentence and should not be mistaken for surnames.
SENTENCE_OPENERS = "And But Das Der Die For Les Los That The This Und Une Was With"
