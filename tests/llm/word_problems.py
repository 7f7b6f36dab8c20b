"""Synthetic word problems, and documents containing leaked variants, inconsistent variants or distractors."""

import random
import re

from tests.llm.corpora import prose

# Placeholders: A, B and C are people; N, M and K are numbers; T and S are objects; U is a unit.
QUESTION_TEMPLATES = [
    "{A} has {N} {T} and gives {M} {T} to {B}. How many {T} does {A} have left?",
    "{A} walks {N} {U} to school and {B} walks {M} {U}. How much farther does {A} walk than {B}?",
    "A shop sold {N} {T} to {A} and {M} {S} to {B}. Did {A} buy more than {B}?",
    "If {A} saves ${N} every month, how long will {A} need to afford a bike that costs ${M}?",
    "{A} is {N} years older than {B}, and {B} is twice as old as {C}. How old is {A} if {C} is {M}?",
    "{A} packs {N} {T} into each of {M} crates. Then {B} takes {K} {T} away from {A}. What remains?",
    "The rope that {A} bought is {N} {U} long. After {A} cuts off {M} {U}, what length is left for {B}?",
    "{A} and {B} share {N} {T} equally. {B} loses {M} of them. How many {T} do {A} and {B} own now?",
    "Yesterday {A} counted {N} {T}. Today {A} counts {M} more, and tells {B}. What number does {B} hear?",
    "{A} owes {B} ${N} and pays back ${M}. What does {A} still owe?",
    "When {A} met {B}, she carried {N} {T} and {M} {S}. How many {S} did {A} carry after dropping {K}?",
    "A train takes {A} {N} {U} north, and a bus takes {A} another {M} {U}. Find the distance that {A} covered.",
]
DISTRACTOR_TEMPLATES = [
    "{A} has {N} {T} and wants {M} more before the weekend, says {B}.",
    "{A} walks {N} {U} every morning, because {B} recommended it years ago.",
    "A shop sold {N} {T} last winter, which surprised {A} and annoyed {B}.",
    "How many {T} does {A} really need? Hardly {N}, according to {B}.",
    "{A} and {B} share {N} {T} with the neighbours whenever there is a feast.",
    "{A} is {N} years old and lives with {B} and {C} near the harbour.",
]
PEOPLE = """Mei, Olu, Priya, Mary Jane, Li Wei, Jean-Luc, Mr. Okafor, Dr. Ana Silva, O'Brien, Zoë, Rose, Will, Mark,
    Björn, Siti Nur Aisyah, Carlos, Fatima, Ivan"""
NUMBERS = [
    *map(str, range(2, 30)),
    "1,250",
    "3.5",
    "seven",
    "twenty five",
    "forty-two",
    "two hundred and six",
]
THINGS = [
    "apples",
    "stamps",
    "marbles",
    "pears",
    "toy cars",
    "candles",
    "books",
    "paper clips",
]
UNITS = ["km", "miles", "metres", "feet", "yards"]

LEAK_TRANSFORMS = {"as written": str, "lower case": str.lower, "upper case": str.upper}


def make_benchmark_items() -> list[str]:
    values = {
        "A": "Tom",
        "B": "Ann",
        "C": "Bob",
        "N": 48,
        "M": 31,
        "K": 36,
        "T": "apples",
        "S": "pens",
        "U": "km",
    }
    return [question.format(**values) for question in QUESTION_TEMPLATES]


def generate_labelled_documents(
    samples_per_question: int = 10,
) -> list[tuple[str, str]]:
    """Return (text, label) pairs. ``LEAK_TRANSFORMS`` labels mark benchmark items with new values; the rest are clean."""
    rng, cases = random.Random(0), []

    def fill_template(template: str) -> str:
        samples = (
            rng.sample(re.split(r",\s+", PEOPLE), 4),
            rng.sample(NUMBERS, 3),
            rng.sample(THINGS, 2),
        )
        values = dict(zip("ABCDNMKTS", sum(samples, [])), U=rng.choice(UNITS))
        return template.format(**values).replace(" she ", rng.choice([" she ", " he "]))

    for _ in range(samples_per_question):
        for question in QUESTION_TEMPLATES:
            cases += [
                (transform(fill_template(question)), label)
                for label, transform in LEAK_TRANSFORMS.items()
            ]
            cases.append(
                (
                    fill_template("{D}".join(question.rsplit("{A}", 1))),
                    "one person too many",
                )
            )
        cases += [
            (fill_template(distractor), "lookalike")
            for distractor in DISTRACTOR_TEMPLATES * 2
        ]
    return [
        (f"{prose(seed, 12)} {text}\n{prose(-seed - 1, 5)}", label)
        for seed, (text, label) in enumerate(cases)
    ]
