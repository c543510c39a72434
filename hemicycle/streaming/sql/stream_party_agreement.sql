-- uses: mart_party_agreement
SELECT * FROM mart_party_agreement
