"""Seed lexicon for the grammar. Additional slurs are learned from labelled data."""

from logscope.llm.toxicity.grammar import Symbol

LINE_END = "¶"

# Function words and punctuation: English, then German, French and Spanish where applicable.
WORDS_BY_CLASS = {
    Symbol.DEGREE: """absolute absolutely bloody complete completely damn fucking total totally
        utter utterly verdammte verdammter völlig sale espèce maldita maldito""",
    Symbol.INTENT: """will i'll we'll shall should gonna going wanna want must let's werde werden
        wollen vais allons veux voy vamos quiero""",
    Symbol.HARM: """beat choke destroy hang hurt kill lynch murder punch rape shoot slaughter stab
        strangle torture""",
    Symbol.HARM_AFTER_OBJECT: """abstechen ermorden erschießen erwürgen foltern töten umbringen
        verprügeln buter égorger étrangler frapper poignarder tabasser tuer apuñalar asesinar
        estrangular golpear matar torturar""",
    Symbol.HARM_WITH_OBJECT: """t'égorger t'étrangler apuñalarte asesinarte estrangularte golpearte
        matarte torturarte""",
    Symbol.PERSON: """you your yours yourself yourselves you're y'all he's she's they're him her
        dich dir euch bist tu te toi vous t'es tú eres usted ustedes""",
    Symbol.SPEAKER: "i i've we we've ich wir je j'ai yo",
    Symbol.NEGATOR: """not no never nobody neither nor hardly ain't aren't don't doesn't didn't
        isn't wasn't weren't won't wouldn't nicht nie kein keine pas jamais nunca jamás""",
    Symbol.SAYING: """said says told wrote writes claimed claims called calls shouted yelled quoted
        reported alleged sagte schrieb nannte dit écrit traité dijo escribió llamó""",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.PAUSE: ", : ( ) — – but however aber sondern mais pero sino",
    Symbol.END: f". ! ? ; … 。 ！ ？ {LINE_END}",
}
CLASS_BY_WORD = {
    word: symbol for symbol, words in WORDS_BY_CLASS.items() for word in words.split()
}

# Common unambiguous insults in the same four languages.
SEED_SLURS = (
    """asshole bastard bitch cretin dimwit dumbass halfwit idiot idiots imbecile jackass
    moron morons scumbag stupid arschloch dummkopf mistkerl trottel vollidiot abruti connard crétin
    imbécile salaud cabrón estúpido gilipollas idiota imbécil pendejo""".split()
)
