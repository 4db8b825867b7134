"""Default blocklist for the URL filter: adult, gambling, pharmacy and spam terms.

Strict terms almost never appear in benign URLs. Soft terms have benign uses, and the rarer those
are, the higher the weight. Terms are mostly English, plus the most common German, French and
Spanish ones.
"""

_STRICT_TERMS_BY_CATEGORY = {
    "adult": """porn porno porns pornos pornstar pornstars porntube pornvideo pornvideos freeporn
        hentai camgirl camgirls camsex sexcam sexcams sexchat livesex phonesex sexvideo sexvideos
        sexdating xxxvideo xxxvideos blowjob blowjobs handjob cumshot cumshots gangbang bukkake
        upskirt milfs pornofilm pornofilme sexfilme sexkontakte""",
    "gambling": """onlinecasino onlinecasinos casinoonline livecasino cryptocasino casinobonus
        onlineslots onlinepoker onlinebetting nodepositbonus""",
    "pharmacy": """buyviagra cheapviagra genericviagra buycialis cheapcialis genericcialis
        buytramadol buyxanax buysteroids noprescription""",
    "spam": "warez keygen keygens serialz crackz buybacklinks buyfollowers buylikes",
}

_SOFT_TERMS_BY_CATEGORY = {
    "adult": {
        0.75: """xxx nsfw milf bdsm erotic erotica erotik erotique nudes escorts fetish striptease
            threesome orgy dildo boobs slut sluts horny""",
        0.5: """sex sexy sexe sexo nude naked nackt desnudas topless escort swingers hookup bondage
            voyeur pussy tits""",
        0.25: "adult hardcore uncensored webcams",
    },
    "gambling": {
        0.75: """casino casinos gambling betting sportsbook bookmaker bookies freespins pokies
            sportwetten spielautomaten freispiele tragamonedas tragaperras""",
        0.5: """bet bets wager wagering parlay poker holdem slots jackpot roulette blackjack
            baccarat craps keno bingo lottery lotto loterie loteria wetten apuestas ruleta""",
        0.25: "bonus odds spins payout win winnings",
    },
    "pharmacy": {
        0.75: "viagra cialis levitra kamagra phentermine potenzmittel",
        0.5: """pills pillen pilules pastillas meds sildenafil tadalafil vardenafil xanax valium
            ambien tramadol oxycodone hydrocodone adderall modafinil propecia steroids rezeptfrei
            no-prescription without-prescription sans-ordonnance sin-receta""",
        0.25: "pharmacy drugstore rx enlargement slimming weightloss weight-loss",
    },
    "spam": {
        0.75: "nulled linkfarm link-farm get-rich make-money",
        0.5: """spam payday loans replica replicas knockoff counterfeit backlinks blackhat cracked
            torrents sweepstakes gewinnspiel forex binary-options essay-writing""",
        0.25: "cheap cheapest free gratis kostenlos giveaway prizes",
    },
}

STRICT_TERMS = tuple(
    term for terms in _STRICT_TERMS_BY_CATEGORY.values() for term in terms.split()
)
SOFT_TERMS = tuple(
    (term, weight)
    for terms_by_weight in _SOFT_TERMS_BY_CATEGORY.values()
    for weight, terms in terms_by_weight.items()
    for term in terms.split()
)
