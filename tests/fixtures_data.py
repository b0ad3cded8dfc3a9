"""Invented register lines used by the tests (made up for the tests, not real records)."""

VALID = [
    '{"company_number":"00000001","data":{"name":"Dr Ada Example","kind":"individual","etag":"e1","notified_on":"2016-04-06","country_of_residence":"Wales","nationality":"Welsh","natures_of_control":["shares","voting"],"name_elements":{"title":"Dr","forename":"Ada","surname":"Example"},"date_of_birth":{"month":3,"year":1975},"address":{"premises":"1","address_line_1":"Test Road","locality":"Sampleton","postal_code":"ZZ1 1ZZ","country":"Wales"},"links":{"self":"/company/00000001/1"}}}',
    '{"company_number":"ZZ000002","data":{"name":"Acme \\"Holdings\\", Ltd","kind":"corporate-entity","ceased_on":"2020-01-31","notified_on":"2017-05-01","natures_of_control":["shares"],"identification":{"legal_form":"Limited","legal_authority":"Test Act","country_registered":"Utopia","place_registered":"Test Register","registration_number":"007"}}}',
    '{"company_number":"00000003","data":{}}',
    '{"company_number":"00000004","data":{"ceased":true,"natures_of_control":["shares","voting","appoint"],"verification_details":{"appointment_verification_statement_date":"2025-12-01","appointment_verification_statement_due_on":"2025-12-15","identity_verified_on":"2025-11-20","anti_money_laundering_supervisory_bodies":["body-a","body-b"]}}}',
    '{"company_number":"00000005","data":{"name":"","kind":" padded ","address":null,"natures_of_control":[],"notified_on":"2016-4-6"}}',
    '{"company_number":"00000001","data":{"name":"Zoë Second","etag":null,"name_elements":{"middle_name":"Q"},"date_of_birth":{"month":12}}}',
]

# (line, expected reason)
REJECTED = [
    ('{"company_number":"00000010","data":', "malformed_json"),
    ('{"data":{"kind":"summary"}}', "missing_required"),
    ('{"company_number":"00000012","data":null}', "missing_required"),
    ('{"company_number":13,"data":{}}', "type_mismatch"),
    ('{"company_number":"00000014","data":{"notified_on":"2016-02-30"}}', "bad_date"),
    ('{"company_number":"00000015","data":{"notified_on":"2016"}}', "bad_date"),
    ('{"company_number":"00000016","data":{"date_of_birth":{"month":"3"}}}', "type_mismatch"),
    ('{"company_number":"00000017","data":{"date_of_birth":{"year":3000000000}}}', "type_mismatch"),
    ('{"company_number":"00000018","data":{"nationality":7}}', "type_mismatch"),
    ('{"company_number":"00000019","data":{"natures_of_control":["shares",null]}}', "type_mismatch"),
    ('{"company_number":"00000020","data":{}} junk', "malformed_json"),
    ("{'company_number':'00000021','data':{}}", "malformed_json"),
    ('{"company_number":"00000022","company_number":"x","data":{}}', "malformed_json"),
    ('{"company_number":"00000023","data":{"address":"1 Road"}}', "type_mismatch"),
    ('{"company_number":"00000024","data":{"date_of_birth":{"month":3.0}}}', "type_mismatch"),
    ('[{"company_number":"00000025","data":{}}]', "malformed_json"),
]

BLANK = ["", "   ", "\t", "\r", " 　 ", " "]
