"""From delivered text files to published tables."""

import os

from blockroll.jobs import tables_from_delivery

COUNTS = "_AddressBlockCountList_"
# Made-up deliveries: quotes, blank lines, columns in another order, other separators, Latin-1.
FILES = {
    f"20_Kansas{COUNTS}062022.txt": '"BLOCK GEOID","TOTAL HOUSING UNITS","TOTAL GROUP QUARTERS"\n"200010001001000",100,"1"\n\n',
    f"20_Kansas{COUNTS}072024.txt": "TOTAL GROUP QUARTERS,BLOCK GEOID,TOTAL HOUSING UNITS\n0,200010001001000,110\n",
    f"20_Kansas{COUNTS}072025.txt": "BLOCK GEOID|TOTAL HOUSING UNITS|TOTAL GROUP QUARTERS\n200010001001000|121|0\n20TOTAL|121|0\n",
    "block-place-ks.csv": 'county,tract,block,place,CountyName,PlaceName,pop20\n"County code",Tract,Block,Place code,a,b,c\n'
                          "20001,0001.00,1000,12345,Allen KS,Iola,9\n",
    "block-place-mo.csv": "place,county,tract,block,PlaceName\nPlace code,County code,Tract,Block,b\n54321,29001,0001.00,1000,Else\n",
    "block-cosub-ks.csv": "county,tract,block,cousub20,CountyName,MCDName\n20001,0001.00,1000,11111,Allen KS,Iola town\n",
    "tab20_zcta520_tabblock20_natl.txt": "OID|GEOID_ZCTA5_20|GEOID_TABBLOCK_20\n1|66749|200010001001000\n",
    "tab20_zcta520_county20_natl.txt": "GEOID_ZCTA5_20|GEOID_COUNTY_20|AREALAND_ZCTA5_20|AREALAND_COUNTY_20|AREALAND_PART\n"
                                       "66749|20001|10|20|10\n",
    "ct-2022blockcrosswalk.csv": "block_fips_2020,block_fips_2022\n090010101011000,091900101011000\n",
    "county-adjacency.txt": "County Name|County GEOID|Neighbor Name|Neighbor GEOID|Length\nAllen County, KS|20001|X|20003|1.5\n",
    "county-cbsa-lookup.csv": "county,cbsa23,cbsaname23,cbsa_type\nCounty code,CBSA,Name,Type\n20001,10000,Iol\xe1,Micro\n",
}


def test_delivered_files_become_published_tables(spark, out_dir):
    folder = os.path.join(out_dir, "delivered")
    os.mkdir(folder)
    for name, text in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="latin-1") as f:
            f.write(text)
    tables = tables_from_delivery(spark, folder, os.path.join(out_dir, "tables"), database="delivered")
    assert len(tables) == 18
    b = tables["block"].collect()
    assert [(r.block_geoid, r.HU_20, r.HU_24, r.HU_25, r.gq_20) for r in b] == [("200010001001000", 100, 110, 121, 1)]
    assert (b[0].zcta_20, b[0].place, b[0].placename, b[0].mcdname, b[0].ua) == ("66749", "12345", "Iola", "Iola town", None)
    assert tables["county"].first().county_name == "Allen County, KS"
    assert tables["county_indexes"].first().cbsa23 == "10000"
    assert tables["zcta_indexes"].count() == 1
    assert spark.table("delivered.county_to_cbsa").first().cbsa_name == "Iolá"
    lacking = {(r.file_name, r.column_name) for r in spark.table("delivered.missing_columns").collect()}
    assert ("block-place-mo.csv", "countyname") in lacking and ("block-cosub-ks.csv", "county") not in lacking
