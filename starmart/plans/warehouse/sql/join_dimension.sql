SELECT agency_id, f.* EXCLUDE agency_id, agency_name FROM wh_fact f JOIN wh_agency USING (agency_id)
