"""Lookup tables of given names and surnames used to generate surrogates."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

# Common given names, by script and gender. Names that are also common words are excluded.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Amelia Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma "
        "Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía "
        "Maria María Marie Mary Monika Olivia Patricia Priya Sarah Sofia Sophie Susan Ursula"
    ),
    ("Latin", "male"): (
        "Ahmed Andrew Antonio Bob Carlos Charles Daniel David François George Hans Henry Jacques "
        "James Javier John José Joseph Juan Jürgen Klaus Luis Matthew Michael Miguel Mohammed "
        "Nicolas Oliver Pablo Paul Peter Pierre Richard Robert Stefan Thomas William Wolfgang"
    ),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Ιωάννα Μαρία Σοφία",
    (
        "Greek",
        "male",
    ): "Γεώργιος Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}
# Common surnames, sorted by length.
SURNAMES = (
    "Kim Lee Roy Tan Chen Diaz Khan Roth Ruiz Sato Adams Clark Davis Evans Jones Lopez Meyer Novak "
    "Patel Rossi Silva Becker Dubois Garcia Harris Jensen Moreau Murphy Okafor Tanaka Wilson "
    "Bennett Collins Edwards Fischer Johnson Laurent Ramirez Schmidt Stewart Anderson Campbell "
    "Fournier Gonzalez Mitchell Robinson Thompson Fernandez Henderson Rodriguez Schneider"
)


@dataclass(frozen=True)
class NameTables:
    """`given` names keyed by Unicode script and gender (`female` or `male`), plus `surnames`.

    Each name is a single word. Given names are also used to detect the start of a person's name
    and to infer gender.
    """

    given: Mapping[tuple[str, str], Sequence[str]]
    surnames: Sequence[str]


COMMON_NAMES = NameTables(
    {group: names.split() for group, names in GIVEN_NAMES.items()}, SURNAMES.split()
)
