"""Labelled strings to tell random keys from ordinary identifiers.

Both kinds are labelled by how they are made: identifiers are joined from words
of four languages in the usual styles, with some ruled lines, random strings are drawn from the
alphabets that keys are written in. The same strings come out every time.
"""

import random
import string

WORDS = """
access account action active address agent alert amount analysis application archive argument array article asset attribute author average
background balance batch binary block browser buffer build button cache calendar callback campaign cancel category center change channel character
check child class client cluster code collection color column command comment commit common company component compress condition config connection
console constant contact container content context control convert cookie copy core count country create current customer data database date default
delete delivery description design detail device dialog digest directory disable discount display distribution document domain download driver
duplicate edit element email enable encoding engine entry environment error event example exception execute expected export expression extension
factory failure feature field file filter final finish folder font format forward frame function gateway general generate global graph group guide
handler hardware hash header health height hidden history home host image implementation import index information initial input insert instance
integer interface internal international invoice item job journal keyboard label language large last layout length level library license limit link
list loader local location lock logger login machine mail manager map market master matrix maximum member memory menu merge message method metric
minimum mobile mode model module monitor month mouse name native network next node notification number object offset operation option order organization
original output overview owner package page parameter parent parser partition password path pattern payment pending performance permission person
picture platform player plugin pointer policy position prefix preview previous price primary print priority private process product profile program
project property protocol provider proxy public publish purchase quality quantity query question queue quick random range rate reader record recovery
reference region register relation release remote remove render repeat replace report repository request require reset resource response result retry
return review right role root router rule runtime sample save schedule schema scope screen script search second section security select sequence
serial server service session setting shadow share shipping signal simple single size snapshot social software source special stack standard start
state static statistics status storage stream string structure student style subject submit success summary support surface switch symbol synchronize
system table target task team template temporary terminal test text theme thread through time title toggle token tool total track traffic training
transaction transfer translation transport trigger type uninstall unique update upload usage user utility validate value variable vector vendor version
video view visible volume warning weather website weight width window wizard worker workflow wrapper write yesterday zone
the and for with this that from have which their would there about where these other should between without thinking nothing everything
ab alle arbeit auch aufgabe auswertung bearbeitung bedeutung benutzer bericht beschreibung bestellung bild datei daten durch eigenschaft ein einheit einstellung
entwicklung ergebnis erste fehler freundschaft gemeinschaft geschichte geschwindigkeit gesellschaft haupt hersteller inhalt jahr kennzeichen kunde
land leistung lieferung mit nachricht nicht oder preis quelle rechnung schnittstelle schule seite sicherheit sprache stadt stelle strasse suche tag
teil und unter unternehmen verarbeitung verbindung verein vertrag verwaltung verzeichnis von vorschlag welt werkzeug wert wichtig wirtschaft wissenschaft
zeichen zeit zentrum zusammen
ahora algunos archivo ayuda bajo buscar cambio cantidad ciudad comercio como conocimiento contrario cuenta cuando desarrollo desde donde ejemplo empresa
entonces entrada escuela espacio estado fecha funcionamiento gobierno guerra hacer historia idioma lugar manera mensaje mientras momento mundo nombre
nuevo numero para pero persona porque precio primero problema producto proyecto pueblo puerta que quien respuesta salida seguridad siempre siguiente
sobre tiempo todos trabajo usuario valor ventana verdad vida
adresse ailleurs ainsi alors appareil argent aujourd aussi avant avec beaucoup besoin bureau cependant chaque chemin chose commande comment compte
connaissance dans depuis dernier dessous deux developpement donner donnees ecole encore enfant enregistrement ensemble entre entreprise environnement
exemple fichier fonctionnement gouvernement heure homme jamais jour langue leur lieu livraison maintenant maison mesure moins monde montant mot
nombre nouveau ouverture parce pendant petit peut plusieurs pour pourquoi premier prix produit quelque recherche reponse reseau semaine service
seulement societe souvent sujet sur temps toujours travail trouver utilisateur valeur ville vous
""".split()

ALPHABETS = (
    string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "-_",
    string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits, string.ascii_uppercase + "234567", "0123456789abcdef", "0123456789ABCDEF",
)
SIZE = 8_000


def identifier(rng: random.Random) -> str:
    """Two to six words in one of the usual styles, at times with a number; rarely a ruled line."""
    if rng.random() < 0.02:
        return rng.choice("-=_+/") * rng.randint(20, 80)
    words = [rng.choice(WORDS) for _ in range(rng.randint(2, 6))]
    capital = [w.capitalize() for w in words]
    name = rng.choice([
        "_".join(words), "_".join(words).upper(), "-".join(words), "/".join(words), "".join(words), "".join(words).upper(), "".join(capital), words[0] + "".join(capital[1:]),
        "-".join(capital), "/".join(["_".join(words[:2]), *words[2:]]),
    ])
    number = rng.choice([str(rng.randint(0, 99)), f"{rng.randint(1990, 2039)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}"])
    return name + rng.choice(["", "_", "-", "/"]) + number if rng.random() < 0.2 else name


def random_string(rng: random.Random) -> str:
    """Twenty to 64 characters of one alphabet."""
    return "".join(rng.choices(rng.choice(ALPHABETS), k=rng.randint(20, 64)))


def labelled(size: int = SIZE, seed: int = 1) -> list[tuple[str, bool]]:
    """``size`` strings of each kind, and whether they are random."""
    rng = random.Random(seed)
    return [(make(rng), is_random) for make, is_random in ((identifier, False), (random_string, True)) for _ in range(size)]
