"""Labelled training data for the default tagger. All names, numbers and addresses are synthetic.

The CRF uses only word shapes and a few cue words, so one or two examples are enough to learn a format. For a
corpus with other formats, add rows to :func:`default_examples`.
"""

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kithlex.llm.batches import parse_arrow_schema, rows_to_batch

_ANNOTATION_PATTERN = re.compile(r"\{(\w+) ([^}]*)\}")

# One example per line, with personal data annotated as {kind text}. The unannotated lines at the end are hard negatives.
_ANNOTATED_SENTENCES = """\
Write to {email anna.berg@example.com} for a copy of the report.
questions go to {email j_okafor77@mail.example.org} or to the front desk
Contact: {email M.Duval@example.net}
Bitte schreiben Sie an {email jürgen.weiß@example.de} oder rufen Sie an.
envía un correo a {email lucía.3@correo2.example.es} con el número
écrivez à {email rené-85@example.fr} pour la suite.
The login came from {ip 192.0.2.14} and then from {ip 198.51.100.7} within the hour.
blocked {ip 203.0.113.254} after three tries
Der Rechner {ip 10.24.130.66} antwortet nicht, {ip 172.116.205.31} schon.
client {ip 2001:db8:85a3:0:0:8a2e:370:7334} closed the connection
her address was {ip 2001:0db8:00a1:ffee:0c12:77ab:0000:0042} at the time
peer {ip 2001:db8:0:1:5ef:10a:3c:9} left and {ip 2001:db8:ac10:fe01:0:0:b2:1d} joined
It was charged to {card 4000123412341234} last week.
la tarjeta {card 5100000011112223} de la cuenta
Seen once. {card 6011000990139425} Nothing else was stored.
from {ip 198.51.100.23} {card 4222000033334445} and the rest
Card number: {card 4000 1234 5678 9011}, valid until 2031.
paid with {card 5100 0000 1111 2223} in the shop
they billed {card 6011 0009 9013 9425} again
mit {card 4222 0000 3333 4445} bezahlt
saved {card 5100 7777 6666 5554} and {card 4000 5555 4444 3332}
carte {card 4000-1234-5678-9011} pour le paiement
use {card 5100-0000-1111-2223} instead
the old card {card 340000111122223} has expired, as has {card 3700 001111 22223} before it
His card is {card 370000999988887} and hers is {card 3400 009999 88887}.
Call {phone (202) 555-0143} after six.
the office answers on {phone (415) 555-0199} most days
She left {phone (312) 555-0111} Then she hung up.
reach us at {phone +1 (202) 555-0178} during the week
oder {phone +1 (646) 555-0102} für die Zentrale
Dial {phone +44 20 7946 0958} from abroad.
Phone: {phone 202-555-0164}
you can try {phone 617-555-0120} or {phone 1-800-555-0135} instead
Fax {phone 202.555.0187} and phone {phone 303.555.0116} are both new.
call me on {phone 020 7946 0123} tomorrow
Mobile: {phone 07700 900461}
her mobile is {phone 07700 900982} now
Tel. {phone 030 23125678}
Telefon: {phone 069/90009123}
Telefon {phone 089/99998456} ab neun Uhr
Tel. {phone 01 99 00 12 34}
appelez le {phone 06 39 98 45 67} avant midi
Teléfono: {phone 912 000 345}
su teléfono es {phone 600 000 789} desde ayer
My name is {name Maria Lindqvist} and I live nearby.
Hello, my name is {name Tom Adeyemi}.
her name is {name Priya Raman} if you need it
His name is {name John Smith}, as far as I know.
Name: {name Oskar Brandt}
Full name: {name Helen Marie Novak}
Dear {name Samuel Ortega},
Dear {name Ingrid}, thank you for the letter.
Dear Mr. {name Whitfield}, your order has shipped.
We spoke to Mr. {name Daniel Kerr} about the lease.
It was Mrs. {name Abara} who signed.
ask Mrs. {name Laura Chen} at the desk
Ms. {name Fiona O'Hara} will attend, and Ms. {name Tanaka} will not.
The patient saw Dr. {name Emil Varga} twice.
referred by Dr. {name Haddad} in the spring
Prof. {name Ruth Meyer-Lang} and Prof. {name Ito} agreed.
Sincerely, {name Peter Halloran}
Yours sincerely, {name Nadia Karim}
Kind regards, {name Joan McAllister}
Best regards, {name Luis Prado}
Mein Name ist {name Katrin Vogel} und ich wohne hier.
Ihr Name ist {name Jonas Albrecht}.
Sehr geehrter Herr {name Lindner}, vielen Dank.
gestern kam Herr {name Uwe Sommer} mit Frau {name Krüger} vorbei
Sehr geehrte Frau {name Eva Hartmann},
Je m'appelle {name Camille Roux} et je travaille ici.
bonjour, je m'appelle {name Luc Marchand}.
Monsieur {name Girard} et Madame {name Élise Fabre} sont partis.
selon Monsieur {name Paul Renaud}, Madame {name Colin} le savait
Me llamo {name Carmen Ibáñez} y vivo aquí.
hola, me llamo {name Diego Salas}.
el señor {name Mateo Ruiz} y la señora {name Vidal} llegaron tarde
La señora {name Inés Molina} habló con el señor {name Pardo}.
You can call {name Rosalind Achebe} on {phone 312-555-0148}.
please contact {name Tobias Wren} at {phone 646-555-0130}, or leave a note
Ask {name Ines Kowalczyk} about the keys.
we met {name Farid Mansour} and thanked {name Greta Olsen}.
Customer: {name Noor Haddad}
The tenant, {name Piet Janssen}, moved out.
signed by {name Colm Brady} in ink
Author: {name Lena Marchetti}
{name David Okoro} runs the night shift.
{name Sarah Lindgren}, who was there, saw nothing.
It was sent to {name Michael Brandt} and {name Emma Rossi} last week.
the prize went to {name Juan Herrera}.
Gestern hat {name Klaus Richter} den Vertrag gelesen.
le dossier de {name Sophie Lambert} est complet
He lives at {address 42 Alder Street} with his sister.
send it to {address 1180 North Harbor Street} by Friday
Address: {address 7 Millbrook Road}
they moved to {address 305 Old Quarry Road} last year
The house at {address 96 Linden Avenue} is hers.
deliver to {address 2210 Fairview Avenue}, second floor
Her address is {address 18 Orchard Lane}.
parked outside {address 540 Willow Lane} all night
we met at {address 123 Maple Drive} and walked to {address 9 Cedar Drive}
Sie wohnt in der {address Kieler Straße 14} im Hinterhaus.
Anschrift: {address Bonner Straße 203}
il habite au {address 12 rue des Lilas} depuis mai
adresse : {address 5 rue Lamartine}
vive en la {address Calle Olmo 27} desde niño
Dirección: {address Calle Mayor 8}
She was born on {birth_date 14/03/1986} in a small town.
he was born on {birth_date 1979-11-02} and grew up abroad
Date of birth: {birth_date 1991-07-23}
date of birth {birth_date 05/30/1964} as stated
DOB: {birth_date 12/01/2001}
with DOB {birth_date 1958-02-17} on file
Born on {birth_date 4 June 1972}, he left early.
born on {birth_date March 19, 1988} near the coast
Er wurde geboren am {birth_date 09.10.1975} in der Stadt.
geboren am {birth_date 27.01.1990}
SSN: {id_number 000-12-3456}
the form shows {id_number 666-45-0000} next to the signature
His number is {id_number 900-00-1234}.
und {id_number 000-98-7654} steht dort
Her SSN is {id_number 000112222} on the old card.
Passport {id_number X00123456} was renewed.
with passport number {id_number C00987654} at the gate
IBAN: {id_number DE00123456780000111122}
pay into {id_number GB00TEST12345600001111} by Monday
IBAN {id_number FR00 1234 5678 0000 1111 2222 333} pour le loyer
con DNI {id_number 00000123X} y con DNI {id_number 00004567T} en la lista
The river rose. Nobody on the bank was surprised, and the ferry ran as usual.
It is. That is all. What it was, or is, matters little. This is The End.
So. Well. No. Yes, of course. And then. Perhaps.
Nothing.
Introduction
A Short History Of Nearly Forgotten Bridges And Other Works
Home About Products Pricing Support Careers Blog
Very Very Very Very Good good good good
tags: Art Books Cinema Design Food Games History Music Nature Science Sport Style Travel Work and more
so on. Red Green Blue Yellow Orange Purple Brown Black White Grey Pink Gold Silver Teal Navy Lime Rust
Buy Cheap Best Top New Hot Free Fast Easy Big Deals Now Here Today Online Sale Shop Store Offer Price buy now
The capital is Lisbon and the largest lake is Lake Alqueva.
They flew from New York to Buenos Aires on Monday with Northern Air.
as it says in The Long Winter, it is Only Natural that the snow stays
Contact Us Today or call Customer Service. Ask the author. Tell them we met in North Wales.
Thank You. The patient was calm, and the customer is always right. Meet the team.
Anna smiled. Then Peter and Maria went home, as Paul had said.
The name of the game is patience. Her name was never given. My name is not on the list.
Dear reader, the street was quiet and the road was dear to him.
Call it what you like. The phone rang. Mail arrives at noon. The address is unknown.
Dear Sir or Madam, we regret the delay.
Der Zug kam spät. Die Leute warteten auf dem Bahnsteig, und es ist Zeit für das Essen.
Eine Frau und ein Herr gingen über die Straße. Das ist Neue Musik. Ende.
Le train est en retard. La rue est vide, et les gens de Saint Malo attendent. Enfin. À demain.
El tren llegó tarde. La calle es larga y el señor no está en Santa Cruz. Bueno. Ya.
vorlen aptish, morrow quenneth dal. Orvish telmen, parn ostler. Quill. Dunmore aven tress, wold.
Halden morr. Ostry fennel brack, tull. Wimble. Sarn ettle, corvin Drell ansel pith. Yarrow, Lathe onner.
BUY NOW!! LIMITED OFFER!! FREE SHIPPING ON ALL ORDERS.!! IT IS TRUE,!! CALL TODAY
win*** big$$$ prizes### now%%% click&&& Here.*** Really,$$$
news | sport | Weather | travel, | Culture. | Contact | Jobs |
Released under the Example Public License, Version 2.1.
This work is shared under EX BY-SA 3.0. See the General Terms, version 4.
Copyright (c) 2019 Example Software Foundation. All rights reserved.
License-Identifier: EX-1.0-or-later
Upgrade from 3.11.4 to 3.12.0 or build 10.0.19045 before 2025.
The meeting is on 2024-05-17 at 14:30, and the next on 03/06/2024 or 21.06.2024.
It opened on 4 June 1972 and closed on March 19, 1988 after 16 years.
Sales rose 12.5% to $1,250,000 in 2021, from 980 000 in 2020.
See pages 120-135 and 1204-1219 (2003), table 7 (12) or section 4.2.
The war of 1914-1918 ended. They won 3-1 with 42 shots and 305 passes.
Order 48213377 shipped with 12 items, invoice 2023-00481, ticket #90417.
The timestamp 1700000000 equals 1700000000000 in milliseconds.
values 10 20 30 40 50 and 100 200 300 and 1024 2048 4096
the years 2001 2002 2003 were dry
ISBN 978-0-00-000000-2 has 320 pages and 18 Colour Plates.
Chapter 12 The Return and Top 10 Summer Recipes
x = 3 + 4 * (12 - 5) and y = f(2) + 1
see https://www.example.com/docs/page-2.html?id=77 or example.org/a_b
commit 9f2c1ab47e0d3c55 and checksum = "0a1b2c3d4e5f60718293a4b5c6d7e8f9" match
set mode=fast7 and id=ZX81QW77RT55PL00 for model A320 or part BX-2041
follow @example on the 3rd of May, at 9:15 p.m., e.g. with a well-known don't-care
"""

# Formats that are personal data in any context, plus hard negatives that never are. Each is inserted into the
# templates below, so the CRF learns the format instead of overfitting to the surrounding words in the examples above.
_STANDALONE_ENTITIES = (
    "{phone 415-555-0172}",
    "{phone 1-888-555-0109}",
    "{phone (503) 555-0166}",
    "{phone 212.555.0153}",
    "{id_number 000-55-1234}",
    "{id_number DE00987654320000333344}",
    "{card 4000 1111 2222 3339}",
    "{email zoë.adler@example.org}",
    "Dr. {name Moreau}",
    "Mr. {name Owen Pryce}",
    "DOB {birth_date 1983-04-26}",
    "born {birth_date 17/11/1969}",
    "dated 2021-08-30",
    "120-135",
    "10.2.117",
    "Open Harbor",
)
_CONTEXT_TEMPLATES = (
    "_",
    "It is _.",
    "_ was in the file.",
    "They noted _, then left.",
    "Ask Human Resources at _.",
    "see below (_) for more",
    'value="_";',
    "Is it _? Try: _!",
    "Nothing else. ask for _",
    "seen: {ip 192.0.2.7}; _; _",
)


def parse_marked(line: str) -> tuple[str, list[tuple[str, int, int]]]:
    """Parse an annotated line into its plain text and ``(kind, start, end)`` spans."""
    text, *parts = _ANNOTATION_PATTERN.split(line)
    spans = []
    for kind, value, trailing_text in zip(parts[::3], parts[1::3], parts[2::3]):
        spans.append((kind, len(text), len(text) + len(value)))
        text += value + trailing_text
    return text, spans


def labelled_sentences() -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Return all handwritten and templated examples, parsed with :func:`parse_marked`."""
    augmented_lines = (
        template.replace("_", entity)
        for entity in _STANDALONE_ENTITIES
        for template in _CONTEXT_TEMPLATES
    )
    return [
        parse_marked(line)
        for line in (*_ANNOTATED_SENTENCES.splitlines(), *augmented_lines)
    ]


def default_examples(spark: SparkSession) -> DataFrame:
    """Return the default ``(text, spans)`` training examples in English, German, French and Spanish."""
    schema = parse_arrow_schema(
        "text string, spans array<struct<kind: string, start: int, end: int>>"
    )
    return spark.createDataFrame(
        pa.Table.from_batches([rows_to_batch(labelled_sentences(), schema)])
    )
