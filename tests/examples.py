"""Small synthetic inputs for each source type, with hand-calculated expected results."""

MOVIES = """\
10, Alpha (2001), Drama|War
9, Beta (2002), Drama
30, Unrated (2003), Comedy
40, Alpha (2001), War

50
"""

USERS = """\
1, M, 18, 3, 00501
2, F, 19, 3, 00502
3, M, 35, 3, 00503
4, F, 36, 3, 00504
5, M, 50, 3, 00505
6, U, 51, 3, 00506
7, F, 40
"""

FIRST_RATINGS = """\
1, 10, 2.0, 100
2, 10, 5.0, 101
3, 10, 4.5, 102
4, 10, 5.0, 103
5, 10, 3.5, 104
1, 99, 2.0, 105
"""

SECOND_RATINGS = """\
1, 9, 4.0, 106
1, 9, 4.0, 106
3, 9, 4.0
6, 9, 4.0, 107
7, 9, 4.0, 108
2, 40, 5.0, 109
2, 40
"""

# Movies 10 and 9 tie for the highest mean, and "10" sorts first lexicographically.
RATING_REPORTS = {
    "movie": [
        "Alpha (2001)\tAverageRating: 4.00 (TotalRatings: 5)",
        "Unrated (2003)\tAverageRating: NaN (TotalRatings: 0)",
        "Alpha (2001)\tAverageRating: 5.00 (TotalRatings: 1)",
        "Beta (2002)\tAverageRating: 4.00 (TotalRatings: 5)",
        "\tAverageRating: 2.00 (TotalRatings: 1)",
        "Alpha (2001)\tlà phim có đánh giá trung bình cao nhất: 4.00",
    ],
    "genre": ["Drama\tAvg: 4.00, Count: 10", "War\tAvg: 4.17, Count: 6"],
    "gender": [
        "Alpha (2001)\tMale: 3.33, Female: 5.00",
        "Unrated (2003)\tMale: NaN, Female: NaN",
        "Alpha (2001)\tMale: NaN, Female: 5.00",
        "Beta (2002)\tMale: 4.00, Female: NaN",
    ],
    "age": [
        "Alpha (2001)\t0-18: 2.0  18-35: 4.75  35-45: 4.25  50+: NA  ",
        "Unrated (2003)\t0-18: NA  18-35: NA  35-45: NA  50+: NA  ",
        "Alpha (2001)\t0-18: NA  18-35: 5.0  35-45: NA  50+: NA  ",
        "Beta (2002)\t0-18: 4.0  18-35: 4.0  35-45: NA  50+: 4.0  ",
    ],
}

REVIEWS = """\
id;review;aspect;category;sentiment
1;"Phòng SẠCH; ""rất"" đẹp
và rộng";CLEANLINESS;ROOMS;positive
1;Phòng đẹp!;CLEANLINESS;ROOMS;positive
2;wi-fi chậm & ồn;QUALITY;FACILITIES;negative
3;Và... rất;GENERAL;HOTEL;positive
4;;GENERAL;HOTEL;positive
5;giá tốt;;HOTEL;neutral
id;review;aspect;category;sentiment
"""

# The capitalised stopword and the two-token stopword never match.
STOPWORDS = "và\nrất\r\nvà\nPhòng\ngiá tốt\n"

CLEANED_REVIEWS = [
    "1;phòng,phòng,rộng,sạch,đẹp,đẹp;CLEANLINESS;ROOMS;positive",
    "2;&,chậm,fi,wi,ồn;QUALITY;FACILITIES;negative",
    "5;giá,tốt;;HOTEL;neutral",
]

_POSITIVE_WORD_COUNTS = ["ROOMS,phòng,2", "ROOMS,đẹp,2", "ROOMS,rộng,1", "ROOMS,sạch,1"]
_NEGATIVE_WORD_COUNTS = [
    f"FACILITIES,{word},1" for word in ("&", "chậm", "fi", "wi", "ồn")
]

REVIEW_OUTPUTS = {
    "top_words": ["phòng,2", "đẹp,2", "&,1", "chậm,1", "fi,1"],
    "category": ["FACILITIES,1", "ROOMS,1"],
    "aspect": ["CLEANLINESS,1", "QUALITY,1"],
    "most_negative_aspect": ["QUALITY,negative,1"],
    "most_positive_aspect": ["CLEANLINESS,positive,1"],
    "top_positive_words": _POSITIVE_WORD_COUNTS,
    "top_negative_words": _NEGATIVE_WORD_COUNTS,
    "top_related_words": [
        *_NEGATIVE_WORD_COUNTS,
        "HOTEL,giá,1",
        "HOTEL,tốt,1",
        *_POSITIVE_WORD_COUNTS,
    ],
}
