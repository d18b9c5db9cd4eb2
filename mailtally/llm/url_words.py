"""Built-in seed vocabulary for the URL filter."""

# Words that mark a site as unwanted: gambling, adult content, pill shops, adverts, spam and piracy.
UNWANTED = """
    casino poker bets betting gambling jackpot slots roulette lottery bookmaker
    adult porn xxx sex escort nude erotic hentai
    pills viagra cialis steroids
    ads adserver adclick popunder
    spam scam phishing malware payday warez keygen
""".split()

# Words that are common on unwanted sites, but are not enough on their own to block a URL.
SUSPECT = "free win cheap bonus cash hot buy track click farm prize lucky".split()

# Neutral words found in host names and paths, roughly in descending order of frequency.
ORDINARY = """
    www com org net the and for news blog home web online info page index html about my new
    world city school university library research science health book books wiki docs help support
    forum shop store market travel sport sports music video photo art food recipes garden family
    daily times post journal press media review guide learn study open source code data tech
    software cloud project team group club community public local national state county museum
    history nature weather energy water house life work jobs business bank law legal service
    services center office design game games film radio mail map maps search article story event
    best top big good green blue red north south east west road roads leads reads heads threads
    uploads downloads education care clinic doctor hospital window windows winter wine farmer
    farmers hotel essex sussex middlesex alphabets specialist socialist spills scampi example
""".split()
